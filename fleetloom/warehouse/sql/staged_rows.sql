-- Each raw row with its staged columns beside it.
-- uses: readable_times
SELECT raw_data.*,
       event_name AS event_type,
       on_entity AS entity_type,
       id AS entity_id,
       created.instant AS updated_at,
       if(isnan(location_lat), NULL, location_lat) AS entity_location_lat,
       if(isnan(location_lng), NULL, location_lng) AS entity_location_lng,
       located.instant AS entity_location_updated_at,
       started.instant AS operating_period_start,
       finished.instant AS operating_period_finish,
       make_timestamp(epoch_us(loaded_at)) AS load_time,
       1 + (load_time >= '2023-12-14 12:00:00')::BIGINT + (load_time >= '2023-12-27 12:00:00')::BIGINT AS batch_no
FROM raw_data
LEFT JOIN readable_times AS created ON created.text = created_at
LEFT JOIN readable_times AS located ON located.text = location_created_at
LEFT JOIN readable_times AS started ON started.text = start_at
LEFT JOIN readable_times AS finished ON finished.text = finish_at
