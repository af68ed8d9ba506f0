-- uses: vehicle_positions
WITH RECURSIVE served AS (
    SELECT organization_id, [floor(lat * 500)::BIGINT, floor(lng * 500)::BIGINT] AS cell, count(*) AS position_count
    FROM vehicle_positions
    GROUP BY ALL
    HAVING position_count >= 3
), touching AS (
    SELECT organization_id, a.cell, b.cell AS neighbour
    FROM served AS a
    JOIN served AS b USING (organization_id)
    WHERE abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
), connected AS (
    SELECT organization_id, cell AS origin, position_count, cell FROM served
    UNION
    SELECT organization_id, origin, position_count, neighbour FROM connected JOIN touching USING (organization_id, cell)
)
SELECT organization_id, origin[1] AS cell_y, origin[2] AS cell_x, position_count,
       min(cell)[1] AS area_y, min(cell)[2] AS area_x, count(*) AS area_cells
FROM connected
GROUP BY ALL
