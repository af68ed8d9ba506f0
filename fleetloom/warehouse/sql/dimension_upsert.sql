-- uses: staged_rows
WITH members AS (
    SELECT 'dim_entity' AS dimension, list(batch_no) AS seen FROM staged_rows GROUP BY entity_id, entity_type
    UNION ALL
    SELECT 'dim_organization', list(batch_no) FROM staged_rows GROUP BY organization_id
    UNION ALL
    SELECT 'dim_location', list(batch_no) FROM staged_rows GROUP BY entity_location_lat, entity_location_lng
)
SELECT dimension, batch_no,
       count(*) FILTER (list_contains(seen, batch_no)) AS batch_members,
       count(*) FILTER (list_min(seen) = batch_no) AS inserted,
       count(*) FILTER (list_min(seen) <= batch_no) AS table_rows
FROM (
    SELECT dimension, unnest(range(1, 4)) AS batch_no
    FROM (VALUES ('dim_entity'), ('dim_organization'), ('dim_location')) AS dimensions(dimension)
)
LEFT JOIN members USING (dimension)
GROUP BY ALL
