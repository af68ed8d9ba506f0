-- uses: vehicle_legs, positions_in_period, avg_distance_per_period
WITH spikes AS (
    SELECT organization_id, vehicle_id, to_at AS updated_at, true AS is_spike
    FROM vehicle_legs
    QUALIFY speed_kmh > 150 AND lead(speed_kmh) OVER (PARTITION BY organization_id, vehicle_id ORDER BY to_at) > 150
), judged AS (
    SELECT *, lag(lat) OVER track AS from_lat, lag(lng) OVER track AS from_lng
    FROM positions_in_period
    LEFT JOIN spikes USING (organization_id, vehicle_id, updated_at)
    WINDOW track AS (PARTITION BY period_id, vehicle_id, is_spike ORDER BY updated_at)
)
SELECT period_id, avg_distance_km, count(is_spike) AS spike_count,
       coalesce(sum(2 * 6371.0088 * asin(sqrt(
           pow(sin(radians(lat - from_lat) / 2), 2)
           + cos(radians(from_lat)) * cos(radians(lat)) * pow(sin(radians(lng - from_lng) / 2), 2)
       ))) FILTER (is_spike IS NULL), 0)
           / nullif(count(DISTINCT vehicle_id) FILTER (is_spike IS NULL), 0) AS clean_avg_distance_km
FROM judged
JOIN avg_distance_per_period USING (period_id)
GROUP BY period_id, avg_distance_km
