-- uses: numbered_legs
SELECT organization_id, floor(from_lat * 100)::BIGINT AS cell_y, floor(from_lng * 100)::BIGINT AS cell_x,
       floor(lat * 100)::BIGINT AS next_y, floor(lng * 100)::BIGINT AS next_x, to_at, seconds
FROM numbered_legs
WHERE seconds <= 300 AND speed_kmh <= 150 AND (cell_y <> next_y OR cell_x <> next_x)
