-- Each object with its time in UTC, and the line count and MD5 that a faithful copy has.
SELECT object_key, make_timestamp(epoch_us(last_modified)) AS modified_at, count(line_no) AS line_count,
       md5(coalesce(string_agg(line_text || chr(10), '' ORDER BY line_no), '')) AS content_md5
FROM source_objects
LEFT JOIN source_lines USING (object_key)
GROUP BY ALL
