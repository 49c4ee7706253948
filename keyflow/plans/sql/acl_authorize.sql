-- one decision per request from super users and ACL grants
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
  FROM expanded GROUP BY ALL), rules AS (
  SELECT *, resource_type AS match_type, false AS any_topic FROM grants
  UNION ALL
  SELECT *, 'Topic' AS match_type, true AS any_topic FROM grants WHERE resource_type = 'Cluster' AND operation IN ('Create', 'All'))
SELECT q.request_id,
       CASE WHEN su OR granted THEN true ELSE false END AS allowed,
       CASE WHEN su THEN 'super_user' WHEN granted THEN 'grant' ELSE 'no_grant' END AS reason
FROM (
  SELECT q.request_id,
         EXISTS (SELECT 1 FROM super_users s WHERE s.principal = q.principal AND s.scope = q.scope) AS su,
         EXISTS (SELECT 1 FROM rules g WHERE q.scope = g.scope AND q.principal = g.principal AND q.resource_type = g.match_type
  AND (g.any_topic OR g.pattern = '*' OR (g.pattern_type = 'LITERAL' AND q.resource_name = g.pattern)
       OR (g.pattern_type = 'PREFIXED' AND starts_with(q.resource_name, g.pattern)))
  AND CASE WHEN g.any_topic THEN q.operation = 'Create'
           ELSE g.operation = q.operation OR g.operation = 'All'
                OR (q.operation = 'Describe' AND g.operation IN ('Read', 'Write', 'Delete', 'Alter')) END) AS granted
  FROM access_requests q) q
