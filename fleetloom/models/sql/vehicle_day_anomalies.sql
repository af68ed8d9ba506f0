-- uses: vehicle_legs
WITH days AS (
    SELECT organization_id, vehicle_id, to_at::DATE AS drive_day, 3600 * sum(distance_km) / sum(seconds) AS day_kmh
    FROM vehicle_legs
    WHERE seconds <= 300 AND speed_kmh BETWEEN 3 AND 150
    GROUP BY ALL
), usual AS (
    SELECT *, median(day_kmh) OVER (PARTITION BY organization_id) AS usual_kmh FROM days
), margins AS (
    SELECT organization_id, if(count(*) >= 5, 3.5 * 1.4826 * median(abs(day_kmh - usual_kmh)), NULL) AS margin_kmh
    FROM usual
    GROUP BY ALL
)
SELECT *, coalesce(abs(day_kmh - usual_kmh) > margin_kmh, false) AS is_anomaly
FROM usual
JOIN margins USING (organization_id)
