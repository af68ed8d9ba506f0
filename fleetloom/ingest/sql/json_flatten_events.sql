-- uses: json_documents
SELECT object_key, line_no,
       document ->> '$.event' AS event_name,
       document ->> '$.on' AS on_entity,
       document ->> '$.at' AS created_at,
       document ->> '$.organization_id' AS organization_id,
       document ->> '$.data.id' AS id,
       try_cast(json_extract(document, '$.data.location.lat')::VARCHAR AS DOUBLE) AS location_lat,
       try_cast(json_extract(document, '$.data.location.lng')::VARCHAR AS DOUBLE) AS location_lng,
       document ->> '$.data.location.at' AS location_created_at,
       document ->> '$.data.start' AS start_at,
       document ->> '$.data.finish' AS finish_at
FROM json_documents
WHERE document IS NOT NULL
