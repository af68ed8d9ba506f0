-- uses: owned_events
SELECT * EXCLUDE (origin), origin.load_time AS loaded_at
FROM owned_events
WHERE updated_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entity_id, updated_at
    ORDER BY origin.load_time DESC, event_type, organization_id, origin.lat, origin.lng,
             operating_period_start, operating_period_finish
) = 1
