-- uses: calendar_days, stg_events
SELECT strftime(known, '%Y%m%d') AS date_id, strftime(known, '%Y-%m-%d') AS date_day, year(known) AS year,
       strftime(known, '%Y-%m') AS year_month, strftime(known, '%m') AS month, day(known) AS day,
       monthname(known) AS month_name, dayname(known) AS day_of_week, isodow(known) >= 6 AS is_weekend
FROM (SELECT calendar_day AS known FROM calendar_days UNION SELECT updated_at::DATE FROM stg_events)
WHERE known IS NOT NULL
