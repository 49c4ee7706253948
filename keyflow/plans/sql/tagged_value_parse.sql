-- head, counter and status of every running-aggregate text, split as the reducer splits it
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(value) AS value
  FROM store_changelog WHERE value IS NOT NULL),
f AS (SELECT *, regexp_replace(value, '-+$', '') AS t FROM r),
g AS (
  SELECT *, CASE WHEN t = '' THEN (CASE WHEN value = '' THEN [''] ELSE []::VARCHAR[] END) ELSE string_split(t, '-') END AS fields
  FROM f),
h AS (
  SELECT *, fields[1] AS head, regexp_replace(fields[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS second FROM g),
c AS (SELECT *, CASE WHEN regexp_full_match(second, '[+-]?[0-9]+') THEN TRY_CAST(second AS INTEGER) END AS counter FROM h)
SELECT topic, "partition", "offset", value, head, counter,
       CASE WHEN counter IS NULL THEN 'error' WHEN len(fields) > 2 THEN 'ambiguous' ELSE 'ok' END AS status
FROM c
