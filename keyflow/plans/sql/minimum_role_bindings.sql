-- least role bindings per app, from its kind and its lists
WITH items AS (
  SELECT app_id, kind, scope, principal, 'sources' AS what, unnest(coalesce(sources, []::VARCHAR[])) AS name FROM apps
  UNION ALL SELECT app_id, kind, scope, principal, 'sinks', unnest(coalesce(sinks, []::VARCHAR[])) FROM apps
  UNION ALL SELECT app_id, kind, scope, principal, 'side_topics', unnest(coalesce(side_topics, []::VARCHAR[])) FROM apps
  UNION ALL SELECT app_id, kind, scope, principal, 'consumer_groups', unnest(coalesce(consumer_groups, []::VARCHAR[])) FROM apps
  UNION ALL SELECT app_id, kind, scope, principal, 'app_id', app_id FROM apps
  UNION ALL SELECT app_id, kind, scope, principal, 'fixed', NULL FROM apps
), recipes(kind, what, fixed_scope, role, rtype, pattern_type) AS (VALUES
  ('stream', 'sources', NULL, 'DeveloperRead', 'Topic', 'LITERAL'),
  ('stream', 'sinks', NULL, 'DeveloperWrite', 'Topic', 'LITERAL'),
  ('stream', 'app_id', NULL, 'DeveloperRead', 'Topic', 'PREFIXED'),
  ('stream', 'app_id', NULL, 'DeveloperRead', 'Group', 'PREFIXED'),
  ('stream', 'app_id', NULL, 'DeveloperWrite', 'Topic', 'PREFIXED'),
  ('stream', 'app_id', NULL, 'DeveloperWrite', 'Group', 'PREFIXED'),
  ('stream', 'app_id', NULL, 'DeveloperManage', 'Topic', 'PREFIXED'),
  ('stream', 'app_id', NULL, 'DeveloperManage', 'Group', 'PREFIXED'),
  ('service', 'fixed', NULL, 'SecurityAdmin', NULL, NULL),
  ('service', 'side_topics', 'main', 'ResourceOwner', 'Topic', 'LITERAL'),
  ('service', 'consumer_groups', 'main', 'ResourceOwner', 'Group', 'LITERAL'),
  ('admin', 'fixed', 'main', 'SystemAdmin', NULL, NULL))
SELECT DISTINCT coalesce(r.fixed_scope, i.scope) AS scope, i.principal, r.role,
       CASE WHEN r.rtype IS NOT NULL THEN r.rtype || ':' || i.name END AS resource, r.pattern_type
FROM items i JOIN recipes r ON i.kind = r.kind AND i.what = r.what
WHERE r.rtype IS NULL OR i.name IS NOT NULL
