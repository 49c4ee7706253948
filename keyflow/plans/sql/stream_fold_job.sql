-- source-topic keys: current value, since when it holds, how often it changed, and records
WITH records AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value, "timestamp" FROM topic_records
  WHERE topic = 'source-topic' AND key IS NOT NULL),
steps AS (
  SELECT *, row_number() OVER w AS place, CASE WHEN row_number() OVER w > 1 AND value IS DISTINCT FROM lag(value) OVER w THEN 1 ELSE 0 END AS change
  FROM records WINDOW w AS (PARTITION BY key ORDER BY "offset", partition)),
runs AS (SELECT *, sum(change) OVER (PARTITION BY key ORDER BY place) AS run FROM steps),
latest AS (SELECT *, max(run) OVER (PARTITION BY key) AS last_run FROM runs)
SELECT key, arg_max_null(value, place) AS value, arg_min("timestamp", place) FILTER (WHERE run = last_run) AS since,
       sum(change) AS changes, count(*) AS records
FROM latest GROUP BY key
