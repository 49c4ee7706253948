-- grants held by no app, no super user and no known directory group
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
rb AS (
  SELECT scope, principal, role, resource, pattern_type, seq, action,
         max(CASE WHEN action = 'delete' THEN seq END) OVER w AS last_delete,
         arg_max(action, seq) OVER w AS last_action
  FROM role_binding_log
  WINDOW w AS (PARTITION BY scope, principal, role, resource, pattern_type)),
role_current AS (
  SELECT DISTINCT scope, principal, role, resource, pattern_type FROM rb
  WHERE last_action = 'create' AND action = 'create' AND seq > coalesce(last_delete, -1)),
role_grants AS (
  SELECT c.scope, c.principal, o.resource_type, substr(c.resource, strpos(c.resource, ':') + 1) AS pattern,
         coalesce(c.pattern_type, 'LITERAL') AS pattern_type, o.operation
  FROM role_current c JOIN role_operations o
    ON c.role = o.role AND o.resource_type = substr(c.resource, 1, strpos(c.resource, ':') - 1)
  WHERE c.resource IS NOT NULL AND strpos(c.resource, ':') > 0
  UNION ALL
  SELECT c.scope, c.principal, o.resource_type, '*', 'LITERAL', o.operation
  FROM role_current c JOIN role_operations o ON c.role = o.role
  WHERE c.resource IS NULL),
sourced AS (
  SELECT scope, principal, resource_type, pattern, pattern_type, operation, 'acl' AS source FROM grants
  UNION SELECT scope, principal, resource_type, pattern, pattern_type, operation, 'role' AS source FROM role_grants),
members AS (
  SELECT DISTINCT group_name, 'User:' || regexp_replace(regexp_extract(m, '^\s*(?i:uid)=([^,]*)', 1), '^\s+|\s+$', '', 'g') AS principal
  FROM (SELECT group_name, unnest(list_distinct(members)) AS m FROM directory_groups)
  WHERE regexp_matches(m, '^\s*(?i:uid)='))
SELECT DISTINCT source, scope, principal, resource_type, pattern, pattern_type, operation,
       CASE WHEN starts_with(principal, 'Group:') THEN 'unknown_group' ELSE 'unknown_user' END AS kind
FROM sourced
WHERE (starts_with(principal, 'Group:') AND principal NOT IN (SELECT 'Group:' || group_name FROM directory_groups))
   OR (NOT starts_with(principal, 'Group:')
       AND principal NOT IN (SELECT principal FROM apps UNION SELECT principal FROM super_users))
