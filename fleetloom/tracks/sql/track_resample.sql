-- uses: vehicle_positions, numbered_legs
SELECT organization_id, vehicle_id, updated_at AS minute_at, lat, lng, false AS interpolated
FROM vehicle_positions
WHERE updated_at = date_trunc('minute', updated_at)
UNION ALL
SELECT organization_id, vehicle_id, minute_at,
       from_lat + (lat - from_lat) * epoch(minute_at - from_at) / seconds,
       from_lng + (lng - from_lng) * epoch(minute_at - from_at) / seconds,
       true
FROM (
    SELECT *, unnest(range(date_trunc('minute', from_at), to_at, INTERVAL 1 MINUTE)) AS minute_at
    FROM numbered_legs
    WHERE seconds <= 300
)
WHERE minute_at > from_at
