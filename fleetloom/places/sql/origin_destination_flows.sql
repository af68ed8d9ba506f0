-- uses: vehicle_trips
SELECT organization_id,
       floor(start_lat * 100)::BIGINT AS from_y, floor(start_lng * 100)::BIGINT AS from_x,
       floor(end_lat * 100)::BIGINT AS to_y, floor(end_lng * 100)::BIGINT AS to_x,
       count(*) AS trip_count, count(DISTINCT vehicle_id) AS vehicle_count,
       avg(epoch(ended_at - started_at)) AS avg_seconds, avg(distance_km) AS avg_distance_km
FROM vehicle_trips
GROUP BY ALL
