-- Each leg with the coordinates of both its ends and its place in the vehicle's track.
-- uses: vehicle_positions
SELECT *,
       (epoch_us(to_at) - epoch_us(from_at)) / 1e6 AS seconds,
       2 * 6371.0088 * asin(sqrt(
           pow(sin(radians(lat - from_lat) / 2), 2)
           + cos(radians(from_lat)) * cos(radians(lat)) * pow(sin(radians(lng - from_lng) / 2), 2)
       )) AS distance_km,
       3600 * distance_km / seconds AS speed_kmh
FROM (
    SELECT organization_id, vehicle_id, row_number() OVER track AS leg_no, updated_at AS to_at, lat, lng,
           lag(updated_at) OVER track AS from_at, lag(lat) OVER track AS from_lat, lag(lng) OVER track AS from_lng
    FROM vehicle_positions
    WINDOW track AS (PARTITION BY organization_id, vehicle_id ORDER BY updated_at)
)
WHERE from_at IS NOT NULL
