-- per changelog topic: records, tombstones, keys and live keys after compaction
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM store_changelog),
k AS (
  SELECT topic, key, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
         sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS bytes,
         arg_max(value IS NULL, ("offset", "partition")) AS last_tomb
  FROM r GROUP BY topic, key)
SELECT topic, sum(records)::BIGINT AS records, sum(tombstones)::BIGINT AS tombstones, count(*) AS keys,
       count(*) FILTER (WHERE NOT last_tomb) AS live_keys,
       (count(*) FILTER (WHERE NOT last_tomb))::DOUBLE / sum(records) AS ratio, sum(bytes)::BIGINT AS bytes
FROM k GROUP BY topic
