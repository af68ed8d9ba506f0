-- uses: fct_event, dim_entity
WITH star AS (
    SELECT * FROM fct_event JOIN dim_entity USING (entity_id)
), periods AS (
    SELECT entity_id AS period_id, organization_id, operating_period_start AS period_start,
           coalesce(operating_period_finish, 'infinity') AS period_end
    FROM star
    WHERE entity_type = 'operating_period' AND operating_period_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity_id
        ORDER BY updated_at DESC NULLS LAST, period_start DESC, operating_period_finish DESC NULLS LAST,
                 organization_id DESC
    ) = 1
), positions AS (
    SELECT organization_id, entity_id AS vehicle_id, updated_at, location_lat AS lat, location_lng AS lng
    FROM star
    WHERE entity_type = 'vehicle' AND abs(lat) <= 90 AND abs(lng) <= 180
    QUALIFY row_number() OVER (PARTITION BY organization_id, entity_id, updated_at ORDER BY lat, lng) = 1
), legs AS (
    SELECT *, lag(lat) OVER track AS from_lat, lag(lng) OVER track AS from_lng
    FROM periods
    JOIN positions USING (organization_id)
    WHERE period_start <= updated_at AND updated_at < period_end
    WINDOW track AS (PARTITION BY period_id, vehicle_id ORDER BY updated_at)
)
SELECT period_id, organization_id, count(DISTINCT vehicle_id) AS vehicle_count,
       coalesce(sum(2 * 6371.0088 * asin(sqrt(
           pow(sin(radians(lat - from_lat) / 2), 2)
           + cos(radians(from_lat)) * cos(radians(lat)) * pow(sin(radians(lng - from_lng) / 2), 2)
       ))), 0) / vehicle_count AS avg_distance_km
FROM legs
GROUP BY period_id, organization_id
