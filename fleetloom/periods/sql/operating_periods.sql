-- uses: period_revisions
SELECT period_id, organization_id, period_start, period_finish
FROM period_revisions
QUALIFY row_number() OVER (PARTITION BY period_id ORDER BY updated_at DESC NULLS LAST) = 1
