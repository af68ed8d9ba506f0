-- uses: vehicle_legs
SELECT *,
       sum(distance_km) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING) AS week_km,
       sum(distance_km) OVER by_day AS odometer_km
FROM (
    SELECT organization_id, vehicle_id, to_at::DATE AS drive_day, count(*) AS leg_count, sum(distance_km) AS distance_km
    FROM vehicle_legs
    WHERE seconds <= 300
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY organization_id, vehicle_id ORDER BY drive_day)
