-- bindings whose latest command is a create, with their earliest create after the last delete
WITH b AS (
  SELECT scope, principal, role, resource, pattern_type, seq, issued_at, action,
         max(CASE WHEN action = 'delete' THEN seq END) OVER w AS last_delete,
         arg_max(action, seq) OVER w AS last_action
  FROM role_binding_log
  WINDOW w AS (PARTITION BY scope, principal, role, resource, pattern_type))
SELECT scope, principal, role, resource, pattern_type, min(seq) AS since_seq, arg_min(issued_at, seq) AS since
FROM b
WHERE last_action = 'create' AND action = 'create' AND seq > coalesce(last_delete, -1)
GROUP BY scope, principal, role, resource, pattern_type
