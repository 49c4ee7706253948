-- ACL declarations validated and expanded into distinct single grants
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
  FROM expanded GROUP BY ALL)
SELECT * FROM grants
