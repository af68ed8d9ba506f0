-- uses: dim_entity, fct_event
SELECT 'dim_entity' AS model, entity_id, NULL::TIMESTAMP AS updated_at, count(*) AS occurrences
FROM dim_entity WHERE entity_id IS NOT NULL GROUP BY entity_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_event', any_value(entity_id), any_value(updated_at), count(*)
FROM fct_event GROUP BY event_id HAVING count(*) > 1
