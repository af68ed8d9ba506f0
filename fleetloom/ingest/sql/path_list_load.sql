-- uses: json_documents, lake_files
SELECT listed.object_key, bucket.object_key IS NOT NULL AS found,
       count(document) AS loaded_rows, count(line_no) - count(document) AS skipped_lines
FROM lake_files AS listed
LEFT JOIN source_objects AS bucket ON bucket.object_key = listed.object_key
LEFT JOIN json_documents AS content ON content.object_key = bucket.object_key
WHERE listed.object_key LIKE '%.json'
GROUP BY ALL
