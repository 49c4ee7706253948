-- the compacted keyed tables after the whole changelog stream
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "partition" DESC) AS rn FROM store_changelog)
SELECT topic, key, decode(value) AS value FROM r WHERE rn = 1 AND value IS NOT NULL
