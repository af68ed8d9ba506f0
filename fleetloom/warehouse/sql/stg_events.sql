-- uses: staged_rows
SELECT event_type, entity_type, updated_at, organization_id, entity_id, entity_location_lat, entity_location_lng,
       entity_location_updated_at, operating_period_start, operating_period_finish
FROM staged_rows
