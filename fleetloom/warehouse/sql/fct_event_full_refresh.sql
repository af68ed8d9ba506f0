-- uses: fct_event, fct_event_incremental
SELECT refreshed.updated_at::DATE AS event_day, coalesce(sum(stored.copies), 0)::BIGINT AS rows_before,
       sum(refreshed.copies)::BIGINT AS rows_after, count(*) FILTER (stored.copies IS NULL) AS recovered_events
FROM (SELECT entity_id, updated_at, count(*) AS copies FROM fct_event GROUP BY ALL) AS refreshed
LEFT JOIN (SELECT entity_id, updated_at, count(*) AS copies FROM fct_event_incremental GROUP BY ALL) AS stored
       ON stored.entity_id = refreshed.entity_id AND stored.updated_at IS NOT DISTINCT FROM refreshed.updated_at
GROUP BY ALL
