-- uses: numbered_legs
SELECT organization_id, vehicle_id, min(from_at) AS started_at, max(to_at) AS ended_at,
       arg_min(from_lat, leg_no) AS start_lat, arg_min(from_lng, leg_no) AS start_lng,
       arg_max(lat, leg_no) AS end_lat, arg_max(lng, leg_no) AS end_lng,
       count(*) AS leg_count, sum(distance_km) AS distance_km
FROM (
    SELECT *, leg_no - row_number() OVER (PARTITION BY organization_id, vehicle_id ORDER BY leg_no) AS run
    FROM numbered_legs
    WHERE seconds <= 300 AND speed_kmh >= 3
)
GROUP BY organization_id, vehicle_id, run
