-- command history per role binding; a binding is in force exactly after a create
WITH steps AS (
  SELECT scope, principal, role, resource, pattern_type, seq, action,
         coalesce(lag(action) OVER (PARTITION BY scope, principal, role, resource, pattern_type ORDER BY seq) = 'create', false) AS before
  FROM role_binding_log)
SELECT scope, principal, role, resource, pattern_type,
       count(*) FILTER (WHERE action = 'create') AS creates,
       count(*) FILTER (WHERE action = 'delete') AS deletes,
       count(*) FILTER (WHERE (action = 'create' AND NOT before) OR (action = 'delete' AND before)) AS flips,
       count(*) FILTER (WHERE action = 'delete' AND NOT before) AS noop_deletes,
       arg_max(action, seq) = 'create' AS in_force,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM steps GROUP BY ALL
