WITH loads AS (
    SELECT loaded_at, count(*) AS appended, count(*) FILTER (copy_no > 1) AS repeated
    FROM (
        SELECT loaded_at, row_number() OVER (
                   PARTITION BY event_name, on_entity, created_at, organization_id, id, location_lat, location_lng,
                                location_created_at, start_at, finish_at
                   ORDER BY loaded_at
               ) AS copy_no
        FROM raw_data
    )
    GROUP BY loaded_at
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY started_at ORDER BY outcome IS DISTINCT FROM 'success', run_id) AS turn
    FROM load_runs
)
SELECT run_id, make_timestamp(epoch_us(scheduled_at)) AS scheduled_at,
       make_timestamp(epoch_us(coalesce(runs.started_at, loaded_at))) AS started_at, outcome,
       if(turn > 1, 0, coalesce(appended, 0)) AS row_count, if(turn > 1, 0, coalesce(repeated, 0)) AS repeated_rows,
       CASE WHEN run_id IS NULL THEN 'unlogged'
            WHEN runs.started_at > (SELECT coalesce(max(loaded_at), '-infinity') FROM loads) THEN 'unknown'
            WHEN turn > 1 AND appended > 0 THEN 'shared_start'
            WHEN outcome = 'success' THEN if(row_count > 0, 'loaded', 'empty')
            ELSE if(row_count > 0, 'partial', 'idle') END AS status
FROM runs
FULL JOIN loads ON loaded_at = runs.started_at
