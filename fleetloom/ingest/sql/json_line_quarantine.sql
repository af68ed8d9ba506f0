-- uses: json_documents
WITH expected AS (
    SELECT unnest(['data', 'data.location']) AS path, ['OBJECT', 'NULL'] AS allowed
    UNION ALL
    SELECT unnest(['data.location.lat', 'data.location.lng']), ['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL']
    UNION ALL
    SELECT unnest(['event', 'on', 'at', 'organization_id', 'data.id', 'data.location.at', 'data.start', 'data.finish']),
           ['VARCHAR', 'NULL']
)
SELECT object_key, line_no, line_text, if(document IS NULL, 'corrupt', 'wrong_type') AS reason
FROM json_documents
WHERE object_key LIKE '%.json'
  AND NOT regexp_full_match(line_text, '[ \t\r]*')
  AND (document IS NULL
       OR EXISTS (SELECT 1 FROM expected WHERE NOT list_contains(allowed, json_type(document, '$.' || path))))
