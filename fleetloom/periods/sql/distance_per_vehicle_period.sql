-- uses: positions_in_period
SELECT period_id, vehicle_id, organization_id, count(*) AS position_count,
       coalesce(sum(2 * 6371.0088 * asin(sqrt(
           pow(sin(radians(lat - from_lat) / 2), 2)
           + cos(radians(from_lat)) * cos(radians(lat)) * pow(sin(radians(lng - from_lng) / 2), 2)
       ))), 0) AS distance_km
FROM (
    SELECT *, lag(lat) OVER track AS from_lat, lag(lng) OVER track AS from_lng
    FROM positions_in_period
    WINDOW track AS (PARTITION BY period_id, vehicle_id ORDER BY updated_at)
)
GROUP BY ALL
