-- uses: vehicle_events
SELECT organization_id, vehicle_id, updated_at, lat, lng
FROM vehicle_events
WHERE abs(lat) <= 90 AND abs(lng) <= 180
QUALIFY row_number() OVER (PARTITION BY organization_id, vehicle_id, updated_at ORDER BY lat, lng) = 1
