-- producer retries: records repeating key, value and timestamp at another offset of a partition
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
SELECT topic, "partition", key, min("offset") AS first_offset, count(*) - 1 AS copies, list_sort(list("offset")) AS offsets
FROM r GROUP BY topic, "partition", key, value, "timestamp" HAVING count(*) >= 2
