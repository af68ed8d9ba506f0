-- uses: staged_rows, owned_events, incremental_runs
SELECT owned_events.* EXCLUDE (origin), run_no
FROM incremental_runs
JOIN owned_events ON origin.batch_no <= run_no
JOIN (SELECT entity_id, entity_type, min(batch_no) AS first_seen FROM staged_rows GROUP BY ALL) USING (entity_id)
WHERE first_seen <= run_no AND (run_no = 1 OR updated_at > coalesce(mark, '-infinity'))
