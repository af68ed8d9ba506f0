-- uses: numbered_legs
SELECT organization_id, vehicle_id, from_at, to_at, seconds, distance_km, speed_kmh FROM numbered_legs
