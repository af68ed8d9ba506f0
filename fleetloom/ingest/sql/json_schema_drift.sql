-- uses: json_documents
WITH RECURSIVE nodes AS (
    SELECT object_key, line_no, NULL::VARCHAR AS path, document::JSON AS value FROM json_documents
    UNION ALL
    SELECT object_key, line_no, concat_ws('.', nodes.path, member.key), member.value
    FROM nodes, json_each(nodes.value) AS member
    WHERE json_type(nodes.value) = 'OBJECT'
)
SELECT path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BOOLEAN', 'ARRAY', 'NULL') THEN lower(json_type(value))
            ELSE 'number' END AS json_type,
       count(DISTINCT (object_key, line_no)) AS line_count,
       count(DISTINCT object_key) AS object_count,
       make_timestamp(epoch_us(min(last_modified))) AS first_modified,
       path IN ('event', 'on', 'at', 'organization_id', 'data.id', 'data.location.lat', 'data.location.lng',
                'data.location.at', 'data.start', 'data.finish') AS is_known
FROM nodes
JOIN source_objects USING (object_key)
WHERE json_type(value) <> 'OBJECT'
GROUP BY ALL
