-- uses: staged_rows
SELECT event_name, on_entity, created_at, organization_id, id, location_lat, location_lng, location_created_at,
       start_at, finish_at, load_time AS loaded_at,
       concat_ws(',',
           CASE WHEN abs(entity_location_lat) > 90 OR abs(entity_location_lng) > 180 THEN 'bad_coordinate' END,
           CASE WHEN (created_at IS NULL) <> (updated_at IS NULL)
                  OR (location_created_at IS NULL) <> (entity_location_updated_at IS NULL)
                  OR (start_at IS NULL) <> (operating_period_start IS NULL)
                  OR (finish_at IS NULL) <> (operating_period_finish IS NULL) THEN 'bad_time' END,
           CASE WHEN (entity_location_lat IS NULL) <> (entity_location_lng IS NULL) THEN 'half_location' END,
           CASE WHEN id IS NULL OR organization_id IS NULL OR created_at IS NULL THEN 'missing_key' END,
           CASE WHEN coalesce(on_entity, '') NOT IN ('vehicle', 'operating_period') THEN 'unknown_entity' END,
           CASE WHEN coalesce(event_name, '') NOT IN ('create', 'register', 'deregister', 'update')
                THEN 'unknown_event' END
       ) AS reasons
FROM staged_rows
WHERE reasons <> ''
