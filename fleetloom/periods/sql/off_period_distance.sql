-- uses: vehicle_legs, period_spans
SELECT organization_id, vehicle_id, count(*) AS leg_count, sum(km) AS distance_km,
       count(*) FILTER (is_off) AS off_leg_count, coalesce(sum(km) FILTER (is_off), 0) AS off_distance_km
FROM (
    SELECT organization_id, vehicle_id, distance_km AS km,
           NOT EXISTS (
               SELECT 1 FROM period_spans AS span
               WHERE span.organization_id = leg.organization_id AND period_start <= from_at AND to_at < period_end
           ) AS is_off
    FROM vehicle_legs AS leg
    WHERE seconds <= 300
)
GROUP BY ALL
