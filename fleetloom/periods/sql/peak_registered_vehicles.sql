-- The head count can only peak at a period's start or when a session opens.
-- uses: period_spans, duty_sessions
WITH instants AS (
    SELECT period_id, organization_id, period_start AS instant FROM period_spans
    UNION
    SELECT period_id, organization_id, registered_at
    FROM period_spans
    JOIN duty_sessions USING (organization_id)
    WHERE period_start <= registered_at AND registered_at < period_end
), counted AS (
    SELECT instants.*, count(vehicle_id) AS on_duty
    FROM instants
    LEFT JOIN duty_sessions AS duty
           ON duty.organization_id = instants.organization_id AND registered_at <= instant AND instant < session_end
    GROUP BY ALL
)
SELECT period_id, organization_id, arg_min(on_duty, instant) AS vehicles_at_start, max(on_duty) AS peak_vehicles,
       first(instant ORDER BY on_duty DESC, instant) AS peak_at
FROM counted
GROUP BY ALL
