-- uses: fct_event
SELECT column_name, entity_id, organization_id, updated_at, event_type
FROM (
    SELECT *,
           unnest(['event_id', 'entity_id', 'updated_at', 'location_id', 'event_type']) AS column_name,
           unnest([event_id, entity_id, updated_at::VARCHAR, location_id, event_type]) AS value
    FROM fct_event
)
WHERE value IS NULL
