-- uses: stg_events
SELECT organization_id, entity_id AS vehicle_id, updated_at, event_type,
       entity_location_lat AS lat, entity_location_lng AS lng
FROM stg_events
WHERE entity_type = 'vehicle' AND organization_id IS NOT NULL AND entity_id IS NOT NULL AND updated_at IS NOT NULL
