-- uses: owned_events, incremental_runs, fct_event_incremental
SELECT run.run_no, entity_id, organization_id, event_type, updated_at, mark,
       CASE WHEN updated_at IS NULL THEN 'no_time' WHEN updated_at = mark THEN 'tie' ELSE 'late' END AS reason,
       EXISTS (
           SELECT 1 FROM fct_event_incremental AS kept
           WHERE kept.entity_id = seen.entity_id AND kept.updated_at = seen.updated_at AND kept.run_no < run.run_no
       ) AS already_stored
FROM owned_events AS seen
JOIN incremental_runs AS run ON origin.batch_no = run.run_no
WHERE run.run_no > 1 AND (updated_at IS NULL OR updated_at <= mark)
