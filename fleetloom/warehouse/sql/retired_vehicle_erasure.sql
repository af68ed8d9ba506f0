-- uses: staged_rows, fct_event
WITH retired AS (
    SELECT entity_id, true AS is_retired FROM staged_rows
    GROUP BY entity_id HAVING bool_or(entity_type = 'vehicle') AND max(batch_no) < 3
), judged AS (
    SELECT *, is_retired IS NULL AS stays FROM staged_rows LEFT JOIN retired USING (entity_id)
), members AS (
    SELECT 'raw_data' AS table_name, stays FROM judged
    UNION ALL SELECT 'fct_event', is_retired IS NULL FROM fct_event LEFT JOIN retired USING (entity_id)
    UNION ALL SELECT 'dim_entity', bool_or(stays) FROM judged GROUP BY entity_id, entity_type
    UNION ALL SELECT 'dim_organization', bool_or(stays) FROM judged GROUP BY organization_id
    UNION ALL SELECT 'dim_location', bool_or(stays) FROM judged GROUP BY entity_location_lat, entity_location_lng
)
SELECT table_name, count(stays) AS rows_before, count(*) FILTER (NOT stays) AS rows_erased,
       count(*) FILTER (stays) AS rows_after
FROM (VALUES ('raw_data'), ('fct_event'), ('dim_entity'), ('dim_organization'), ('dim_location')) AS named(table_name)
LEFT JOIN members USING (table_name)
GROUP BY table_name
