-- uses: json_flatten_events
SELECT * EXCLUDE (object_key, line_no)
FROM json_flatten_events
WHERE object_key IN (SELECT object_key FROM source_objects WHERE object_key LIKE '%.json')
