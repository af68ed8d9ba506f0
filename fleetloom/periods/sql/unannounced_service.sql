-- uses: vehicle_legs, period_spans
WITH off_legs AS (
    SELECT *, max(to_at) OVER (
                  PARTITION BY organization_id ORDER BY from_at, vehicle_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS reach
    FROM vehicle_legs AS leg
    WHERE seconds <= 300 AND speed_kmh BETWEEN 3 AND 150 AND NOT EXISTS (
        SELECT 1 FROM period_spans AS span
        WHERE span.organization_id = leg.organization_id AND period_start <= from_at AND to_at < period_end
    )
), numbered AS (
    SELECT *, count(*) FILTER (from_at > reach + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY organization_id ORDER BY from_at) AS stretch
    FROM off_legs
)
SELECT organization_id, min(from_at) AS started_at, max(to_at) AS ended_at, count(*) AS leg_count,
       sum(distance_km) AS distance_km
FROM numbered
GROUP BY organization_id, stretch
