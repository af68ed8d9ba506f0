-- Calendar columns come from the day alone, so each is null exactly where the day is.
-- uses: dim_entity, dim_organization, dim_location, calendar_days, fct_event, dq_accepted_values, dq_row_count_equal
WITH key_values AS (
    SELECT 'dim_entity' AS model, entity_id AS value FROM dim_entity
    UNION ALL SELECT 'dim_organization', organization_id FROM dim_organization
    UNION ALL SELECT 'dim_location', location_id FROM dim_location
    UNION ALL SELECT 'dim_date', date_id FROM calendar_days
    UNION ALL SELECT 'fct_event', event_id FROM fct_event
), key_counts AS (
    SELECT model, column_name, value, occurrences
    FROM (VALUES ('dim_entity', 'entity_id'), ('dim_organization', 'organization_id'), ('dim_location', 'location_id'),
                 ('dim_date', 'date_id'), ('fct_event', 'event_id')) AS model_keys(model, column_name)
    LEFT JOIN (SELECT model, value, count(*) AS occurrences FROM key_values GROUP BY ALL) USING (model)
), verdicts AS (
    SELECT model, column_name, 'unique' AS test, count(value) FILTER (occurrences > 1) AS failures
    FROM key_counts GROUP BY ALL
    UNION ALL
    SELECT model, column_name, 'not_null', coalesce(max(occurrences) FILTER (value IS NULL), 0)
    FROM key_counts GROUP BY ALL
    UNION ALL
    SELECT 'dim_entity', 'entity_type', 'not_null', count(*) - count(entity_type) FROM dim_entity
    UNION ALL
    SELECT 'dim_date',
           unnest(['date_day', 'year', 'year_month', 'month', 'day', 'month_name', 'day_of_week', 'is_weekend']),
           'not_null', count(*) - count(calendar_day)
    FROM calendar_days
    UNION ALL
    SELECT 'fct_event', unnest(['entity_id', 'updated_at', 'location_id', 'event_type']), 'not_null',
           count(*) - unnest([count(entity_id), count(updated_at), count(location_id), count(event_type)])
    FROM fct_event
    UNION ALL
    SELECT 'dim_entity', 'entity_type', 'accepted_values', count(*) FROM dq_accepted_values WHERE model = 'dim_entity'
    UNION ALL
    SELECT 'fct_event', 'event_type', 'accepted_values', count(*) FROM dq_accepted_values WHERE model = 'fct_event'
    UNION ALL
    SELECT model, '*', 'row_count_equal', (NOT counts_equal)::BIGINT FROM dq_row_count_equal
)
SELECT *, failures = 0 AS passed FROM verdicts
