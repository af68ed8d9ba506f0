-- uses: owned_events, dim_entity, calendar_days
SELECT owned_events.* EXCLUDE (origin, has_location_id, location_lat, location_lng), entity_type, date_id
FROM owned_events
JOIN dim_entity USING (entity_id)
LEFT JOIN calendar_days ON calendar_day = updated_at::DATE
