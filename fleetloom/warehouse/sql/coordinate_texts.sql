-- Each coordinate as it enters a key: in Spark's spelling, which has an exponent below 0.001, after its length.
-- uses: stg_events
SELECT degrees, strlen(text) || ':' || text AS framed
FROM (
    SELECT degrees,
           CASE WHEN degrees = 0 THEN '0.0'
                WHEN isinf(degrees) THEN if(degrees < 0, '-Infinity', 'Infinity')
                WHEN abs(degrees) >= 1e-3 AND abs(degrees) < 1e7 THEN degrees::VARCHAR
                ELSE if(degrees < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
                     || 'E' || floor(log10(abs(degrees)))::INTEGER END AS text
    FROM (
        SELECT degrees, trim(regexp_replace(degrees::VARCHAR, 'e.*|[-.]', '', 'g'), '0') AS digits
        FROM (SELECT entity_location_lat AS degrees FROM stg_events UNION SELECT entity_location_lng FROM stg_events)
    )
)
