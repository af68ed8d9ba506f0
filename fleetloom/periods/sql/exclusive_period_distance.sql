-- uses: vehicle_legs, period_spans
SELECT organization_id, period_id, count(DISTINCT vehicle_id) AS vehicle_count, count(*) AS leg_count,
       sum(km) AS distance_km
FROM (
    SELECT leg.organization_id, period_id, vehicle_id, distance_km AS km
    FROM vehicle_legs AS leg
    LEFT JOIN period_spans AS span
           ON span.organization_id = leg.organization_id AND period_start <= from_at AND to_at < period_end
    QUALIFY row_number() OVER (
        PARTITION BY leg.organization_id, vehicle_id, from_at ORDER BY period_start DESC, period_end, period_id
    ) = 1
)
GROUP BY ALL
