-- unbroken runs of denials per principal, operation and resource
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
logged AS (SELECT * FROM parsed WHERE "at" IS NOT NULL),
ordered AS (
  SELECT *, count(*) FILTER (WHERE decision = 'Allowed') OVER w AS before
  FROM logged WINDOW w AS (PARTITION BY principal, operation, resource_type, resource_name ORDER BY "at", line_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT arg_min(line_id, ("at", line_id)) FILTER (WHERE decision = 'Denied') AS first_line_id, principal, operation, resource_type, resource_name,
       min("at") FILTER (WHERE decision = 'Denied') AS started_at, max("at") FILTER (WHERE decision = 'Denied') AS last_denied_at,
       count(*) FILTER (WHERE decision = 'Denied') AS denied, before > 0 AS had_access,
       min("at") FILTER (WHERE decision = 'Allowed') AS restored_at
FROM ordered GROUP BY principal, operation, resource_type, resource_name, before HAVING count(*) FILTER (WHERE decision = 'Denied') > 0
