WITH located AS (
    SELECT page_id, url,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), ruled AS (
    -- In both lists, longer rules come first.
    SELECT *,
           CASE WHEN ends_with('.' || host, '.example.net') AND starts_with(path, '/en/') THEN 'example.net/en/'
                WHEN ends_with('.' || host, '.example.com') AND starts_with(path, '/de/') THEN 'example.com/de/'
                WHEN ends_with('.' || host, '.org') AND starts_with(path, '/fr/') THEN 'org/fr/'
                WHEN ends_with('.' || host, '.net') AND starts_with(path, '/') THEN 'net/' END AS rule,
           CASE WHEN regexp_matches(subject, '[^a-z0-9]free-.*-download[^a-z0-9]', 's') THEN '^free-*-download^'
                WHEN regexp_matches(subject, '/wp-login\.php[^a-z0-9]') THEN '/wp-login.php^'
                WHEN regexp_matches(subject, '/ads/.*/click[^a-z0-9]', 's') THEN '/ads/*/click^'
                WHEN regexp_matches(subject, '[^a-z0-9]casino[^a-z0-9]') THEN '^casino^'
                WHEN regexp_matches(subject, '[^a-z0-9]spam[^a-z0-9]') THEN '^spam^'
                WHEN regexp_matches(subject, '[^a-z0-9]porn[^a-z0-9]') THEN '^porn^' END AS fitting
    FROM (SELECT *, ' ' || lower(coalesce(url, '')) || ' ' AS subject FROM located)
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') OR rule IS NULL AND fitting IS NOT NULL THEN 'block'
            ELSE 'allow' END AS verdict,
       CASE WHEN rule IS NULL THEN fitting END AS pattern
FROM ruled
