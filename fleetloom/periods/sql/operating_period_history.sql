-- uses: period_revisions
SELECT period_id, row_number() OVER in_time AS version_no, organization_id, period_start, period_finish,
       updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to
FROM (
    SELECT *
    FROM (SELECT *, [organization_id, period_start::VARCHAR, period_finish::VARCHAR] AS state FROM period_revisions)
    WHERE updated_at IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY period_id ORDER BY updated_at)
)
WINDOW in_time AS (PARTITION BY period_id ORDER BY updated_at)
