-- uses: calendar_days, fct_event
SELECT 4 - bit_count(grouping(organization_id, year_month, is_weekend, event_type))::BIGINT AS depth,
       organization_id, year_month, is_weekend, event_type,
       count(*) AS event_count, count(DISTINCT entity_id) AS entity_count, count(DISTINCT location_id) AS location_count
FROM fct_event
LEFT JOIN calendar_days ON calendar_day = updated_at::DATE
GROUP BY ROLLUP (organization_id, year_month, is_weekend, event_type)
HAVING count(*) > 0
