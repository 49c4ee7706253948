-- per ACL grant: roles that cover it and give nothing that its principal lacks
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
g AS (SELECT DISTINCT scope, principal, resource_type, pattern, pattern_type, operation FROM grants),
bound AS (
  SELECT g AS held, r.role, (g.scope, g.principal, g.resource_type, g.pattern, g.pattern_type, r.operation) AS given, r.operation AS op
  FROM g JOIN role_operations r ON r.resource_type = g.resource_type),
judged AS (
  SELECT b.held, b.role,
         bool_or(b.op = b.held.operation OR (b.held.pattern IS NOT NULL AND (b.op = 'All'
           OR (b.held.operation = 'Describe' AND b.op IN ('Read', 'Write', 'Delete', 'Alter'))))) AS covers,
         bool_and(EXISTS (
           SELECT 1 FROM g h
           WHERE h.scope = b.held.scope AND h.principal = b.held.principal AND h.resource_type = b.held.resource_type
             AND ((h.pattern IS NOT DISTINCT FROM b.held.pattern AND h.pattern_type = b.held.pattern_type AND h.operation = b.op)
               OR ((h.operation = b.op OR h.operation = 'All' OR (b.op = 'Describe' AND h.operation IN ('Read', 'Write', 'Delete', 'Alter')))
                 AND NOT (b.held.pattern = '*' AND b.held.pattern_type = 'LITERAL' AND h.pattern_type = 'PREFIXED' AND h.operation = b.op)
                 AND (h.pattern = '*' OR (b.held.pattern <> '*' AND (
                      (h.pattern_type = 'PREFIXED' AND starts_with(b.held.pattern, h.pattern))
                      OR (h.pattern_type = 'LITERAL' AND b.held.pattern_type = 'LITERAL' AND h.pattern = b.held.pattern)))))))) AS allowed
  FROM bound b GROUP BY ALL)
SELECT g.scope, g.principal, g.resource_type, g.pattern, g.pattern_type, g.operation,
       coalesce(list_sort(list(j.role) FILTER (WHERE j.covers AND j.allowed)), []) AS roles
FROM g LEFT JOIN judged j ON j.held IS NOT DISTINCT FROM g
GROUP BY ALL
