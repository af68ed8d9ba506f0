-- uses: json_flatten_events, lake_files
SELECT json_flatten_events.* EXCLUDE (object_key, line_no)
FROM json_flatten_events
JOIN lake_files USING (object_key)
WHERE object_key LIKE 'data/%' AND written_at >= '2024-01-07 17:00:00'
