-- records, bytes, keys, offsets and times per topic partition, per topic and overall
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
SELECT topic, "partition", count(*) AS records,
       sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))::BIGINT AS bytes,
       count(DISTINCT key) AS distinct_keys, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM r GROUP BY ROLLUP (topic, "partition")
