-- held ACL grants with every grant covered by another one dropped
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
pairs AS (
  SELECT (c.scope, c.principal, c.resource_type, c.pattern, c.pattern_type, c.operation) AS ck,
         (x.scope, x.principal, x.resource_type, x.pattern, x.pattern_type, x.operation) AS xk
  FROM g c JOIN g x ON c.scope = x.scope AND c.principal = x.principal AND c.resource_type = x.resource_type
      AND (c.pattern = '*' OR (c.pattern_type = 'PREFIXED' AND starts_with(x.pattern, c.pattern))
           OR (c.pattern_type = 'LITERAL' AND x.pattern_type = 'LITERAL' AND c.pattern = x.pattern))
      AND (c.operation = x.operation OR c.operation = 'All'
           OR (x.operation = 'Describe' AND c.operation IN ('Read', 'Write', 'Delete', 'Alter')))
  WHERE (c.scope, c.principal, c.resource_type, c.pattern, c.pattern_type, c.operation)
        <> (x.scope, x.principal, x.resource_type, x.pattern, x.pattern_type, x.operation)
    AND (x.pattern <> '*' OR c.pattern = '*')
    AND NOT (x.pattern = '*' AND x.pattern_type = 'LITERAL' AND c.operation = x.operation)),
dropped AS (SELECT DISTINCT xk FROM pairs),
counts AS (SELECT ck, count(*) AS covers FROM pairs GROUP BY ck)
SELECT g.*, coalesce(c.covers, 0) AS covers
FROM g LEFT JOIN counts c ON c.ck = (g.scope, g.principal, g.resource_type, g.pattern, g.pattern_type, g.operation)
WHERE (g.scope, g.principal, g.resource_type, g.pattern, g.pattern_type, g.operation) NOT IN (SELECT xk FROM dropped)
