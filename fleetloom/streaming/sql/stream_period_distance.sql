-- uses: distance_per_vehicle_period
SELECT period_id, organization_id, count(*) AS vehicle_count, sum(position_count)::BIGINT AS position_count,
       avg(distance_km) AS avg_distance_km
FROM distance_per_vehicle_period
GROUP BY ALL
