-- uses: vehicle_positions
SELECT organization_id, vehicle_a, vehicle_b, count(*) AS meeting_count,
       min(earlier) AS first_met_at, max(later) AS last_met_at, min(km) AS min_distance_km
FROM (
    SELECT organization_id, a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b,
           least(a.updated_at, b.updated_at) AS earlier, greatest(a.updated_at, b.updated_at) AS later,
           2 * 6371.0088 * asin(sqrt(
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
           )) AS km
    FROM (SELECT *, floor(epoch(updated_at) / 60) AS minute_no FROM vehicle_positions) AS a
    JOIN (SELECT *, floor(epoch(updated_at) / 60) + unnest([-1, 0, 1]) AS minute_no FROM vehicle_positions) AS b
        USING (organization_id, minute_no)
)
WHERE vehicle_a < vehicle_b AND later - earlier <= INTERVAL 30 SECOND AND km <= 0.05
GROUP BY ALL
