-- uses: json_flatten_events
SELECT * EXCLUDE (object_key, line_no) FROM json_flatten_events WHERE object_key LIKE '%.json'
