-- Each staged row with an entity and an organization, once, under the fact's columns.
-- uses: staged_rows, dim_location
SELECT md5(strlen(entity_id) || ':' || entity_id
           || coalesce(strlen(epoch_us(updated_at)::VARCHAR) || ':' || epoch_us(updated_at), '-')) AS event_id,
       entity_id, updated_at, organization_id, place.location_id, operating_period_start, operating_period_finish,
       event_type, place.location_id IS NOT NULL AS has_location_id, place.location_lat, place.location_lng,
       {'batch_no': batch_no, 'load_time': load_time, 'lat': entity_location_lat, 'lng': entity_location_lng} AS origin
FROM staged_rows
LEFT JOIN (SELECT * FROM dim_location WHERE (location_lat IS NULL) = (location_lng IS NULL)) AS place
       ON place.location_lat IS NOT DISTINCT FROM entity_location_lat
      AND place.location_lng IS NOT DISTINCT FROM entity_location_lng
WHERE entity_id IS NOT NULL AND organization_id IS NOT NULL
