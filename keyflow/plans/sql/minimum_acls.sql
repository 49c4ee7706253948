-- least ACL grants per app, from its kind and its lists
WITH items AS (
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
