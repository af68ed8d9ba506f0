SELECT * EXCLUDE (loaded_at), count(*) AS copies,
       make_timestamp(epoch_us(min(loaded_at))) AS first_loaded_at,
       make_timestamp(epoch_us(max(loaded_at))) AS last_loaded_at
FROM raw_data
GROUP BY ALL
