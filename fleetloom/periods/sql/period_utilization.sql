-- uses: vehicle_legs, operating_periods
SELECT period_id, span.organization_id,
       coalesce(sum(seconds) FILTER (seconds <= 300 AND speed_kmh >= 3), 0) AS moving_seconds,
       coalesce(sum(seconds) FILTER (seconds <= 300 AND speed_kmh < 3), 0) AS standing_seconds,
       coalesce(sum(seconds) FILTER (seconds > 300), 0) AS silent_seconds,
       moving_seconds / nullif(moving_seconds + standing_seconds, 0) AS moving_share
FROM operating_periods AS span
LEFT JOIN vehicle_legs AS leg
       ON leg.organization_id = span.organization_id
      AND period_start <= from_at AND to_at < coalesce(period_finish, 'infinity')
GROUP BY period_id, span.organization_id
