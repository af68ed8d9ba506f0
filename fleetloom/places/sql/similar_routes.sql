-- uses: vehicle_positions
WITH routes AS (
    SELECT organization_id, vehicle_id, updated_at::DATE AS day,
           list(DISTINCT floor(lat * 200)::BIGINT || ' ' || floor(lng * 200)::BIGINT) AS cells
    FROM vehicle_positions
    GROUP BY ALL
    HAVING len(cells) >= 5
)
SELECT organization_id, a.vehicle_id AS vehicle_a, a.day AS day_a, b.vehicle_id AS vehicle_b, b.day AS day_b,
       len(list_intersect(a.cells, b.cells)) / len(list_distinct(a.cells || b.cells)) AS similarity
FROM routes AS a
JOIN routes AS b USING (organization_id)
WHERE (a.vehicle_id, a.day) < (b.vehicle_id, b.day) AND similarity >= 0.7
