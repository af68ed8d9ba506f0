SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at) FROM raw_data
UNION ALL BY NAME
SELECT * FROM merged_batch
