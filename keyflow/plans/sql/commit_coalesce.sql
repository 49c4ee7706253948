-- last update per key and hour of the changelog
WITH r AS (SELECT *, (epoch_us("timestamp") // 3600000000) * 3600000000 AS w FROM store_changelog),
x AS (SELECT *, row_number() OVER (PARTITION BY topic, key, w ORDER BY "offset" DESC, "partition" DESC) AS rn FROM r)
SELECT topic, key, make_timestamp(w) AS window_start, make_timestamp(w + 3600000000) AS window_end,
       decode(value) AS value, "offset"
FROM x WHERE rn = 1
