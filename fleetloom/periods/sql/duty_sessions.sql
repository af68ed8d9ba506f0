-- uses: vehicle_events
SELECT organization_id, vehicle_id, updated_at AS registered_at, lead(updated_at) OVER in_time AS deregistered_at,
       lead(updated_at, 1, 'infinity'::TIMESTAMP) OVER in_time AS session_end
FROM (
    SELECT *
    FROM vehicle_events
    WHERE event_type IN ('register', 'deregister')
    QUALIFY event_type IS DISTINCT FROM
            lag(event_type) OVER (PARTITION BY organization_id, vehicle_id ORDER BY updated_at, event_type)
)
WINDOW in_time AS (PARTITION BY organization_id, vehicle_id ORDER BY updated_at, event_type)
QUALIFY event_type = 'register'
