-- uses: vehicle_events
SELECT organization_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'register') AS register_count,
       count(*) FILTER (event_type = 'deregister') AS deregister_count,
       count(DISTINCT vehicle_id) AS vehicle_count
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, updated_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM vehicle_events
)
GROUP BY organization_id, window_start
