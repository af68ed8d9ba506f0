-- uses: vehicle_events, vehicle_positions
SELECT organization_id, vehicle_id, last_event_at, updated_at AS position_at, lat, lng,
       coalesce(registered_at >= coalesce(deregistered_at, '-infinity'), false) AS is_registered
FROM (
    SELECT organization_id, vehicle_id, max(updated_at) AS last_event_at,
           max(updated_at) FILTER (event_type = 'register') AS registered_at,
           max(updated_at) FILTER (event_type = 'deregister') AS deregistered_at
    FROM vehicle_events
    GROUP BY ALL
)
LEFT JOIN (
    SELECT * FROM vehicle_positions QUALIFY updated_at = max(updated_at) OVER (PARTITION BY organization_id, vehicle_id)
) USING (organization_id, vehicle_id)
