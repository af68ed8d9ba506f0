-- uses: vehicle_events, vehicle_positions
SELECT seen.*, latest.updated_at AS deregistered_at
FROM vehicle_positions AS seen
ASOF LEFT JOIN (
    SELECT organization_id, vehicle_id, updated_at, max(event_type) AS state
    FROM vehicle_events
    WHERE event_type IN ('register', 'deregister')
    GROUP BY ALL
) AS latest
    ON seen.organization_id = latest.organization_id AND seen.vehicle_id = latest.vehicle_id
   AND seen.updated_at >= latest.updated_at
WHERE state IS DISTINCT FROM 'register'
