-- per group and partition: the last read, and what lies above it
WITH records AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
last AS (
  SELECT group_id, topic, partition, max(read_at) AS last_read_at, arg_max("offset", (read_at, read_id)) AS read_offset
  FROM group_reads GROUP BY ALL)
SELECT l.group_id, l.topic, l.partition, l.last_read_at, l.read_offset, max(r."offset") AS newest_offset, max(r."offset") - l.read_offset AS lag,
       count(*) FILTER (WHERE r."offset" > l.read_offset) AS unread
FROM last l LEFT JOIN records r ON r.topic = l.topic AND r.partition = l.partition
GROUP BY l.group_id, l.topic, l.partition, l.last_read_at, l.read_offset
