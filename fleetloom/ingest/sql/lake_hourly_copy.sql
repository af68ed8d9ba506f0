-- uses: bucket_objects
SELECT 'raw/' || object_key AS lake_key, line_count, content_md5
FROM bucket_objects
WHERE object_key LIKE '%.json' AND modified_at BETWEEN '2024-01-07 17:00:00' AND '2024-01-07 18:00:00'
