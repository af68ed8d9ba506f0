-- uses: stg_events, fct_event
SELECT organization_id, staged_rows, dropped_rows, fact_rows - staged_rows + dropped_rows AS added_rows, fact_rows,
       fact_rows = staged_rows AS counts_equal
FROM (
    SELECT organization_id,
           count(*) FILTER (NOT in_fact) AS staged_rows,
           count(*) FILTER (entity_id IS NULL OR organization_id IS NULL) AS dropped_rows,
           count(*) FILTER (in_fact) AS fact_rows
    FROM (
        SELECT organization_id, entity_id, false AS in_fact FROM stg_events
        UNION ALL
        SELECT organization_id, entity_id, true FROM fct_event
    )
    GROUP BY organization_id
)
