-- uses: stg_events
SELECT DISTINCT * FROM stg_events
