-- each keyed table as it stood at 2026-06-08 00:00 UTC
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM store_changelog WHERE "timestamp" <= TIMESTAMPTZ '2026-06-08 00:00:00+00')
SELECT topic, key, decode(value) AS value, "offset", "timestamp" FROM r WHERE rn = 1 AND value IS NOT NULL
