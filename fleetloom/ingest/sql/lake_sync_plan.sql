-- uses: lake_files
SELECT object_key,
       CASE WHEN lake_etag IS NULL THEN 'copy' WHEN etag IS NULL THEN 'lake_only'
            WHEN etag = lake_etag THEN 'keep' ELSE 'refresh' END AS action,
       if(action IN ('copy', 'refresh'), size_bytes, 0) AS bytes_to_copy,
       coalesce(versions, 0) AS lake_versions
FROM source_objects
FULL JOIN lake_files USING (object_key)
WHERE object_key LIKE '%.json'
