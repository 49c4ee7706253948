-- each keyed table rebuilt from its changelog: last record per key, tombstones delete
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "partition" DESC) AS rn FROM store_changelog)
SELECT topic, key, decode(value) AS value, "offset" FROM r WHERE rn = 1 AND value IS NOT NULL
