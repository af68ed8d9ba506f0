-- uses: bucket_objects, lake_sync_plan
SELECT 'raw/' || object_key AS lake_key, line_count, content_md5
FROM bucket_objects
JOIN lake_sync_plan USING (object_key)
WHERE action IN ('copy', 'refresh')
