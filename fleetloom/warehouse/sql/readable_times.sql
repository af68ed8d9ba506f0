-- Each readable time text in the raw table, with the instant it names.
SELECT text,
       try_cast(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(offset_minutes) AS instant
FROM (
    SELECT text,
           CASE text[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
               * coalesce(try_cast(text[-5:-4] AS INTEGER) * 60 + try_cast(text[-2:] AS INTEGER), 0) AS offset_minutes
    FROM (SELECT DISTINCT unnest([created_at, location_created_at, start_at, finish_at]) AS text FROM raw_data)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
      AND text NOT LIKE '0000%'
)
