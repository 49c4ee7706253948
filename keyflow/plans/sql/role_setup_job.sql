-- role bindings in force expanded through role_operations into distinct grants
WITH b AS (
  SELECT scope, principal, role, resource, pattern_type, seq, action,
         max(CASE WHEN action = 'delete' THEN seq END) OVER w AS last_delete,
         arg_max(action, seq) OVER w AS last_action
  FROM role_binding_log
  WINDOW w AS (PARTITION BY scope, principal, role, resource, pattern_type)),
current AS (
  SELECT DISTINCT scope, principal, role, resource, pattern_type FROM b
  WHERE last_action = 'create' AND action = 'create' AND seq > coalesce(last_delete, -1)),
g AS (
  SELECT c.scope, c.principal, o.resource_type, substr(c.resource, strpos(c.resource, ':') + 1) AS pattern,
         coalesce(c.pattern_type, 'LITERAL') AS pattern_type, o.operation, (c.role, c.resource, c.pattern_type) AS binding
  FROM current c JOIN role_operations o
    ON c.role = o.role AND o.resource_type = substr(c.resource, 1, strpos(c.resource, ':') - 1)
  WHERE c.resource IS NOT NULL AND strpos(c.resource, ':') > 0
  UNION ALL
  SELECT c.scope, c.principal, o.resource_type, '*', 'LITERAL', o.operation, (c.role, c.resource, c.pattern_type)
  FROM current c JOIN role_operations o ON c.role = o.role
  WHERE c.resource IS NULL)
SELECT scope, principal, resource_type, pattern, pattern_type, operation, count(DISTINCT binding) AS bindings
FROM g GROUP BY scope, principal, resource_type, pattern, pattern_type, operation
