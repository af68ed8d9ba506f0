-- uses: vehicle_events
SELECT vehicle_id, row_number() OVER in_time AS version_no, organization_id,
       updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to
FROM (
    SELECT *
    FROM (SELECT vehicle_id, updated_at, min(organization_id) AS organization_id FROM vehicle_events GROUP BY ALL)
    QUALIFY organization_id IS DISTINCT FROM lag(organization_id) OVER (PARTITION BY vehicle_id ORDER BY updated_at)
)
WINDOW in_time AS (PARTITION BY vehicle_id ORDER BY updated_at)
