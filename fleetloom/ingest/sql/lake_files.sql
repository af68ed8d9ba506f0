-- Each file under raw/, as its newest version.
SELECT lake_key[5:] AS object_key, arg_max(etag, version_id) AS lake_etag,
       make_timestamp(epoch_us(arg_max(updated_at, version_id))) AS written_at, count(*) AS versions
FROM lake_objects
WHERE lake_key LIKE 'raw/%'
GROUP BY lake_key
