-- uses: period_spans
WITH reached AS (
    SELECT *, max(period_end) OVER (
                  PARTITION BY organization_id ORDER BY period_start, period_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS reach
    FROM period_spans
), numbered AS (
    SELECT *, count(*) FILTER (period_start > reach) OVER (PARTITION BY organization_id ORDER BY period_start) AS number
    FROM reached
), merged AS (
    SELECT organization_id, min(period_start) AS window_start,
           nullif(max(period_end), 'infinity'::TIMESTAMP) AS window_finish, count(*) AS period_count
    FROM numbered
    GROUP BY organization_id, number
)
SELECT *, (epoch_us(window_start) - epoch_us(lag(window_finish) OVER in_time)) / 1e6 AS break_seconds
FROM merged
WINDOW in_time AS (PARTITION BY organization_id ORDER BY window_start)
