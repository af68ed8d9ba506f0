WITH counted AS (SELECT run_id, started_at FROM load_runs WHERE outcome = 'success')
SELECT object_key, count(run_id) AS run_count, first(run_id ORDER BY started_at, run_id) AS first_run_id,
       CASE WHEN run_count = 1 THEN 'once'
            WHEN run_count > 1 THEN 'repeated'
            WHEN last_modified < (SELECT max(started_at) FROM counted) THEN 'lost'
            ELSE 'pending' END AS status
FROM source_objects
LEFT JOIN counted ON epoch_us(last_modified) BETWEEN epoch_us(started_at) - 3600000000 AND epoch_us(started_at)
WHERE object_key LIKE '%.json'
GROUP BY object_key, last_modified
