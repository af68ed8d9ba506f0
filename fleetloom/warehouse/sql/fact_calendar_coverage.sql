-- uses: calendar_days, fct_event
SELECT coalesce(calendar_day, updated_at::DATE) AS event_day, date_id, is_weekend,
       count(event_id) AS event_count, count(DISTINCT entity_id) AS entity_count
FROM calendar_days
FULL JOIN (SELECT * FROM fct_event WHERE updated_at IS NOT NULL) ON calendar_day = updated_at::DATE
GROUP BY ALL
