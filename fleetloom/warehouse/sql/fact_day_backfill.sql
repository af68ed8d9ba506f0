-- uses: owned_events
SELECT updated_at::DATE AS event_day, count(*) FILTER (first_batch < 3) AS rows_before, count(*) AS rows_after,
       rows_after > rows_before AS rewritten
FROM (SELECT entity_id, updated_at, min(origin.batch_no) AS first_batch FROM owned_events GROUP BY ALL)
WHERE updated_at IS NOT NULL
GROUP BY event_day
