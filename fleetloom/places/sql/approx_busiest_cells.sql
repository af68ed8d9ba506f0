-- uses: vehicle_positions
SELECT organization_id, cell_y, cell_x,
       (sum(position_estimate) OVER (PARTITION BY organization_id))::BIGINT AS position_total, position_estimate
FROM (
    SELECT organization_id, floor(lat * 1000)::BIGINT AS cell_y, floor(lng * 1000)::BIGINT AS cell_x,
           count(*) AS position_estimate
    FROM vehicle_positions
    GROUP BY ALL
)
QUALIFY position_estimate * 50 >= position_total
