-- uses: cell_moves
WITH labelled AS (SELECT *, to_at < '2023-12-27 00:00:00' AS trains FROM cell_moves), predictions AS (
    SELECT organization_id, cell_y, cell_x, next_y AS best_y, next_x AS best_x
    FROM labelled
    WHERE trains
    GROUP BY organization_id, cell_y, cell_x, next_y, next_x
    QUALIFY row_number() OVER (PARTITION BY organization_id, cell_y, cell_x ORDER BY count(*) DESC, next_y, next_x) = 1
)
SELECT organization_id, cell_y, cell_x, best_y AS next_y, best_x AS next_x,
       count(*) FILTER (trains) AS train_moves, count(*) FILTER (trains AND hits) / train_moves AS probability,
       count(*) FILTER (NOT trains) AS test_moves, count(*) FILTER (NOT trains AND hits) AS test_hits
FROM (
    SELECT *, next_y = best_y AND next_x = best_x AS hits
    FROM labelled
    JOIN predictions USING (organization_id, cell_y, cell_x)
)
GROUP BY organization_id, cell_y, cell_x, best_y, best_x
