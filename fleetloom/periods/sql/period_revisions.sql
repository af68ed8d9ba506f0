-- uses: stg_events
SELECT entity_id AS period_id, organization_id, operating_period_start AS period_start,
       operating_period_finish AS period_finish, updated_at
FROM stg_events
WHERE entity_type = 'operating_period' AND entity_id IS NOT NULL AND organization_id IS NOT NULL
  AND operating_period_start IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entity_id, updated_at
    ORDER BY period_start DESC, period_finish DESC NULLS LAST, organization_id DESC
) = 1
