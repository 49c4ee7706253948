-- allowed and denied decisions per hour, principal, operation and resource
WITH firsts AS (
  SELECT arg_min(line_id, line_id) AS line_id, broker, arg_min(file, line_id) AS file, line
  FROM authorizer_log GROUP BY broker, line),
m AS (
  SELECT *, regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\] ([A-Z]+) Principal = ([^ ]+) is (Allowed|Denied) Operation = ([^ ]+) from host = ([^ ]+) on resource = ([^ :]+):([^ :]+):(.*) \(kafka\.authorizer\.logger\)\z',
           ['at_text', 'level', 'principal', 'decision', 'operation', 'host', 'resource_type', 'pattern_type', 'resource_name']) AS f
  FROM firsts
  WHERE regexp_matches(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\] ([A-Z]+) Principal = ([^ ]+) is (Allowed|Denied) Operation = ([^ ]+) from host = ([^ ]+) on resource = ([^ :]+):([^ :]+):(.*) \(kafka\.authorizer\.logger\)\z')),
parsed AS (
  SELECT line_id, try_strptime(f.at_text, '%Y-%m-%d %H:%M:%S,%g') AS "at", f.level, f.principal, f.decision, f.operation, f.host,
         f.resource_type, f.pattern_type, f.resource_name, broker, file
  FROM m),
logged AS (SELECT * FROM parsed WHERE "at" IS NOT NULL)
SELECT make_timestamp((epoch_us("at") // 3600000000) * 3600000000) AS hour, principal, operation, resource_type, pattern_type, resource_name,
       count(*) FILTER (WHERE decision = 'Allowed') AS allowed, count(*) FILTER (WHERE decision = 'Denied') AS denied
FROM logged GROUP BY ALL
