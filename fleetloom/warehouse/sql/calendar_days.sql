SELECT day::DATE AS calendar_day, strftime(day, '%Y%m%d') AS date_id, strftime(day, '%Y-%m') AS year_month,
       isodow(day) >= 6 AS is_weekend
FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY) AS days(day)
