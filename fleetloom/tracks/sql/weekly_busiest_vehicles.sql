-- uses: vehicle_legs
SELECT organization_id, week_start,
       row_number() OVER (fleet ORDER BY round(distance_km * 1000) DESC, vehicle_id) AS place,
       vehicle_id, distance_km, distance_km / nullif(sum(distance_km) OVER fleet, 0) AS fleet_share
FROM (
    SELECT organization_id, vehicle_id, date_trunc('week', to_at)::DATE AS week_start, sum(distance_km) AS distance_km
    FROM vehicle_legs
    WHERE seconds <= 300
    GROUP BY ALL
)
WINDOW fleet AS (PARTITION BY organization_id, week_start)
QUALIFY place <= 3
