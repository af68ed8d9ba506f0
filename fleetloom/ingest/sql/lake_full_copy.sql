-- uses: bucket_objects
SELECT 'raw/' || object_key AS lake_key, line_count, content_md5 FROM bucket_objects WHERE object_key LIKE '%json'
