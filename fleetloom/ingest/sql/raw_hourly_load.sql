-- uses: json_flatten_events, bucket_objects
SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at) FROM raw_data
UNION ALL
SELECT json_flatten_events.* EXCLUDE (object_key, line_no), TIMESTAMP '2024-01-07 18:00:00'
FROM json_flatten_events
JOIN bucket_objects USING (object_key)
WHERE object_key LIKE '%.json'
  AND (modified_at BETWEEN '2024-01-07 17:00:00' AND '2024-01-07 18:00:00'
       OR NOT EXISTS (SELECT 1 FROM lake_objects WHERE lake_key LIKE 'raw/data/%'))
