-- uses: vehicle_events
SELECT organization_id, vehicle_id, updated_at AS silent_from, lead(updated_at) OVER in_time AS resumed_at
FROM (
    SELECT organization_id, vehicle_id, updated_at,
           max(event_type) FILTER (event_type IN ('register', 'deregister')) AS registration
    FROM vehicle_events
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY organization_id, vehicle_id ORDER BY updated_at)
QUALIFY last_value(registration IGNORE NULLS) OVER in_time = 'register'
    AND coalesce(epoch_us(resumed_at), (SELECT epoch_us(max(loaded_at)) FROM raw_data)) - epoch_us(updated_at) > 600e6
