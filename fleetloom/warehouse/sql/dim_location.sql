-- uses: stg_events, coordinate_texts
SELECT md5(coalesce(lat.framed, '-') || coalesce(lng.framed, '-')) AS location_id,
       entity_location_lat AS location_lat,
       entity_location_lng AS location_lng
FROM stg_events
LEFT JOIN coordinate_texts AS lat ON lat.degrees = entity_location_lat
LEFT JOIN coordinate_texts AS lng ON lng.degrees = entity_location_lng
GROUP BY ALL
