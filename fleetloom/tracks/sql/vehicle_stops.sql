-- uses: numbered_legs
SELECT organization_id, vehicle_id, min(from_at) AS arrived_at, max(to_at) AS left_at, count(*) + 1 AS position_count,
       (arg_min(from_lat, leg_no) + sum(lat)) / position_count AS lat,
       (arg_min(from_lng, leg_no) + sum(lng)) / position_count AS lng
FROM (
    SELECT *, leg_no - row_number() OVER (PARTITION BY organization_id, vehicle_id ORDER BY leg_no) AS run
    FROM numbered_legs
    WHERE seconds <= 300 AND speed_kmh < 3
)
GROUP BY organization_id, vehicle_id, run
HAVING left_at - arrived_at >= INTERVAL 120 SECOND
