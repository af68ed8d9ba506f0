-- uses: dim_entity, fct_event
SELECT 'dim_entity' AS model, 'entity_type' AS column_name, entity_type AS bad_value, count(*) AS row_count
FROM dim_entity WHERE entity_type NOT IN ('operating_period', 'vehicle') GROUP BY entity_type
UNION ALL
SELECT 'fct_event', 'event_type', event_type, count(*)
FROM fct_event WHERE event_type NOT IN ('create', 'register', 'deregister', 'update') GROUP BY event_type
