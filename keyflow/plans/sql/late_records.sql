-- records stamped more than five minutes behind an earlier record of their partition
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM topic_records),
h AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM r)
SELECT topic, "partition", "offset", "timestamp", high,
       (epoch_us(high) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM h WHERE epoch_us(high) - epoch_us("timestamp") > 300000000
