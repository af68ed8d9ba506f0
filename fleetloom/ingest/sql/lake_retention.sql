SELECT lake_key, version_id, size_bytes, age_days,
       version_id = max(version_id) OVER same_key AS is_current,
       min(age_days) OVER same_key < 30 AS key_survives
FROM (
    SELECT *, (epoch_us(TIMESTAMP '2024-01-08 12:00:00') - epoch_us(updated_at)) // 86400000000 AS age_days
    FROM lake_objects
)
WINDOW same_key AS (PARTITION BY lake_key)
QUALIFY age_days >= 30
