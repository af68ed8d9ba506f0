-- uses: stg_events, dim_entity, dim_organization, dim_location, calendar_days, fct_event
SELECT 'stg_events' AS model, 'view' AS "materialized", count(*) AS row_count FROM stg_events
UNION ALL SELECT 'dim_entity', 'table', count(*) FROM dim_entity
UNION ALL SELECT 'dim_organization', 'table', count(*) FROM dim_organization
UNION ALL SELECT 'dim_location', 'table', count(*) FROM dim_location
UNION ALL SELECT 'dim_date', 'table', count(*) FROM calendar_days
UNION ALL SELECT 'fct_event', 'incremental', count(*) FROM fct_event
