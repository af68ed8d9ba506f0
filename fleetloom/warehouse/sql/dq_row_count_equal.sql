-- uses: stg_events, fct_event
SELECT *, row_count = other_row_count AS counts_equal
FROM (
    SELECT 'stg_events' AS model, 'raw_data' AS other_model,
           (SELECT count(*) FROM stg_events) AS row_count, (SELECT count(*) FROM raw_data) AS other_row_count
    UNION ALL
    SELECT 'fct_event', 'stg_events', (SELECT count(*) FROM fct_event), (SELECT count(*) FROM stg_events)
)
