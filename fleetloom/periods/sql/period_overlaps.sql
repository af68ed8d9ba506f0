-- uses: period_spans
SELECT a.period_id AS period_a, b.period_id AS period_b, organization_id,
       greatest(a.period_start, b.period_start) AS overlap_start,
       least(a.period_finish, b.period_finish) AS overlap_finish,
       (epoch_us(overlap_finish) - epoch_us(overlap_start)) / 1e6 AS overlap_seconds
FROM period_spans AS a
JOIN period_spans AS b USING (organization_id)
WHERE a.period_id < b.period_id AND a.period_start < b.period_end AND b.period_start < a.period_end
