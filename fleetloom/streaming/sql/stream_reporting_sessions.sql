-- uses: vehicle_events
SELECT organization_id, vehicle_id, min(updated_at) AS first_at, max(updated_at) AS last_at, count(*) AS event_count
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECOND)
                  OVER (PARTITION BY organization_id, vehicle_id ORDER BY updated_at) AS session_no
    FROM (
        SELECT *, updated_at - lag(updated_at) OVER in_time AS pause
        FROM vehicle_events
        WINDOW in_time AS (PARTITION BY organization_id, vehicle_id ORDER BY updated_at)
    )
)
GROUP BY organization_id, vehicle_id, session_no
