-- uses: staged_rows
SELECT organization_id, load_day, row_count, late_count,
       lags[(row_count + 1) // 2] AS p50_seconds, lags[(row_count * 95 + 99) // 100] AS p95_seconds,
       lags[-1] AS max_seconds
FROM (
    SELECT organization_id, load_time::DATE AS load_day, count(*) AS row_count,
           count(*) FILTER (lag_seconds > 7200) AS late_count, list(lag_seconds ORDER BY lag_seconds) AS lags
    FROM (SELECT *, (epoch_us(load_time) - epoch_us(updated_at)) / 1e6 AS lag_seconds FROM staged_rows)
    WHERE updated_at IS NOT NULL
    GROUP BY ALL
)
