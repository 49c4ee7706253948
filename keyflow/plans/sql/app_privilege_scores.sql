-- per app principal, counts by status and whether it holds exactly its least privileges
WITH d AS (
  SELECT decl_id, scope, regexp_replace(principal, '^\s+|\s+$', '', 'g') AS principal, permission, host,
         list_transform(coalesce(operations, []::VARCHAR[]), lambda o: CASE lower(regexp_replace(o, '^\s+|\s+$', '', 'g'))
           WHEN 'read' THEN 'Read' WHEN 'write' THEN 'Write' WHEN 'describe' THEN 'Describe' WHEN 'create' THEN 'Create'
           WHEN 'delete' THEN 'Delete' WHEN 'alter' THEN 'Alter' WHEN 'all' THEN 'All' END) AS ops,
         list_filter(coalesce(resources, []), lambda r: r IS NOT NULL) AS res,
         coalesce(pattern_type, 'LITERAL') AS pattern_type
  FROM acl_declarations),
accepted AS (
  SELECT * FROM d
  WHERE permission = 'Allow' AND host = '*' AND principal <> 'User:*' AND len(ops) > 0 AND len(res) > 0
    AND len(list_filter(ops, lambda o: o IS NULL)) = 0),
by_op AS (SELECT decl_id, scope, principal, pattern_type, unnest(ops) AS operation, res FROM accepted),
expanded AS (SELECT decl_id, scope, principal, pattern_type, operation, unnest(res) AS r FROM by_op),
grants AS (
  SELECT scope, principal, r.type AS resource_type, r.name AS pattern, pattern_type, operation,
         count(DISTINCT decl_id) AS declarations
  FROM expanded GROUP BY ALL),
needed AS (SELECT * FROM (WITH items AS (
  SELECT app_id, kind, scope, principal, 'sources' AS what, unnest(coalesce(sources, []::VARCHAR[])) AS name FROM apps
  UNION ALL SELECT app_id, kind, scope, principal, 'sinks', unnest(coalesce(sinks, []::VARCHAR[])) FROM apps
  UNION ALL SELECT app_id, kind, scope, principal, 'side_topics', unnest(coalesce(side_topics, []::VARCHAR[])) FROM apps
  UNION ALL SELECT app_id, kind, scope, principal, 'app_id', app_id FROM apps
  UNION ALL SELECT app_id, kind, scope, principal, 'fixed', NULL FROM apps
), recipes(kind, what, resource_type, operation, fixed, pattern_type) AS (VALUES
  ('stream', 'sources', 'Topic', 'Read', NULL, 'LITERAL'),
  ('stream', 'sinks', 'Topic', 'Write', NULL, 'LITERAL'),
  ('stream', 'app_id', 'Topic', 'All', NULL, 'PREFIXED'),
  ('stream', 'app_id', 'Group', 'All', NULL, 'PREFIXED'),
  ('producer', 'sinks', 'Topic', 'Write', NULL, 'LITERAL'),
  ('producer', 'side_topics', 'Topic', 'Write', NULL, 'LITERAL'),
  ('producer', 'side_topics', 'Topic', 'Describe', NULL, 'LITERAL'),
  ('producer', 'fixed', 'Cluster', 'Create', 'kafka-cluster', 'LITERAL'),
  ('reporter', 'side_topics', 'Topic', 'Write', NULL, 'LITERAL'),
  ('reporter', 'side_topics', 'Topic', 'Describe', NULL, 'LITERAL'),
  ('reporter', 'fixed', 'Group', 'Describe', '*', 'LITERAL'),
  ('reporter', 'fixed', 'Cluster', 'Create', 'kafka-cluster', 'LITERAL'),
  ('consumer', 'sources', 'Topic', 'Read', NULL, 'LITERAL'),
  ('consumer', 'fixed', 'Group', 'Read', '*', 'LITERAL'))
SELECT DISTINCT i.scope, i.principal, r.resource_type, coalesce(r.fixed, i.name) AS pattern, r.pattern_type, r.operation
FROM items i JOIN recipes r ON i.kind = r.kind AND i.what = r.what
WHERE coalesce(r.fixed, i.name) IS NOT NULL
)),
held AS (
  SELECT DISTINCT scope, principal, resource_type, pattern, pattern_type, operation FROM grants
  WHERE principal IN (SELECT principal FROM apps)),
report AS (
  SELECT h.*, CASE
      WHEN EXISTS (SELECT 1 FROM needed n WHERE n.scope = h.scope AND n.principal = h.principal AND n.resource_type = h.resource_type
                   AND n.pattern = h.pattern AND n.pattern_type = h.pattern_type AND n.operation = h.operation) THEN 'required'
      WHEN EXISTS (SELECT 1 FROM needed n WHERE n.scope = h.scope AND n.principal = h.principal AND n.resource_type = h.resource_type
      AND (n.pattern = '*' OR (n.pattern_type = 'PREFIXED' AND starts_with(h.pattern, n.pattern))
           OR (n.pattern_type = 'LITERAL' AND h.pattern_type = 'LITERAL' AND n.pattern = h.pattern))
      AND (n.operation = h.operation OR n.operation = 'All'
           OR (h.operation = 'Describe' AND n.operation IN ('Read', 'Write', 'Delete', 'Alter')))) THEN 'redundant'
      ELSE 'excess' END AS status
  FROM held h
  UNION ALL
  SELECT n.*, 'missing' AS status FROM needed n
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.scope = n.scope AND h.principal = n.principal AND h.resource_type = n.resource_type
      AND (h.pattern = '*' OR (h.pattern_type = 'PREFIXED' AND starts_with(n.pattern, h.pattern))
           OR (h.pattern_type = 'LITERAL' AND n.pattern_type = 'LITERAL' AND h.pattern = n.pattern))
      AND (h.operation = n.operation OR h.operation = 'All'
           OR (n.operation = 'Describe' AND h.operation IN ('Read', 'Write', 'Delete', 'Alter'))))),
fleet AS (SELECT scope, principal, count(DISTINCT app_id) AS apps FROM apps GROUP BY ALL),
counts AS (
  SELECT scope, principal,
         count(*) FILTER (WHERE status = 'required') AS required, count(*) FILTER (WHERE status = 'redundant') AS redundant,
         count(*) FILTER (WHERE status = 'excess') AS excess, count(*) FILTER (WHERE status = 'missing') AS missing
  FROM report GROUP BY ALL)
SELECT f.scope, f.principal, f.apps, coalesce(c.required, 0) AS required, coalesce(c.redundant, 0) AS redundant,
       coalesce(c.excess, 0) AS excess, coalesce(c.missing, 0) AS missing,
       coalesce(c.redundant, 0) = 0 AND coalesce(c.excess, 0) = 0 AND coalesce(c.missing, 0) = 0 AS least
FROM fleet f LEFT JOIN counts c ON f.scope = c.scope AND f.principal = c.principal
