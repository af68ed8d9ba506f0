-- uses: staged_rows
SELECT organization_id, vehicle_id, count(*) AS row_count,
       count(*) FILTER (no_time) AS no_time_rows,
       count(*) FILTER (clock_ahead) AS clock_ahead_rows,
       count(*) FILTER (clock_reset) AS clock_reset_rows,
       count(*) FILTER (no_fix) AS no_fix_rows,
       count(*) FILTER (stale_fix) AS stale_fix_rows,
       count(*) FILTER (no_time OR clock_ahead OR clock_reset OR no_fix OR stale_fix) / count(*) AS faulty_share,
       max(ahead_seconds) FILTER (clock_ahead) AS max_ahead_seconds
FROM (
    SELECT organization_id, entity_id AS vehicle_id,
           (epoch_us(updated_at) - epoch_us(load_time)) / 1e6 AS ahead_seconds,
           updated_at IS NULL AS no_time,
           updated_at > load_time AS clock_ahead,
           updated_at < load_time - INTERVAL 365 DAY AS clock_reset,
           event_type = 'update' AND (
               abs(entity_location_lat) <= 90 AND abs(entity_location_lng) <= 180
               AND (entity_location_lat != 0 OR entity_location_lng != 0)
           ) IS NOT TRUE AS no_fix,
           abs(epoch_us(updated_at) - epoch_us(entity_location_updated_at)) > 60e6 AS stale_fix
    FROM staged_rows
    WHERE entity_type = 'vehicle' AND organization_id IS NOT NULL AND entity_id IS NOT NULL
)
GROUP BY ALL
