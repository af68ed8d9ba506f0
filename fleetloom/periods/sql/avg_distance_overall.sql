-- uses: distance_per_vehicle_period
SELECT count(*) AS pair_count, count(DISTINCT period_id) AS period_count, avg(distance_km) AS avg_distance_km
FROM distance_per_vehicle_period
