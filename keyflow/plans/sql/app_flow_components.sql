-- apps grouped into connected data-flow components, labelled by the smallest app id
WITH RECURSIVE writes AS (SELECT DISTINCT app_id, unnest(sinks) AS topic FROM apps),
reads AS (SELECT DISTINCT app_id, unnest(sources) AS topic FROM apps),
links AS (
  SELECT w.app_id AS a, r.app_id AS b FROM writes w JOIN reads r ON w.topic = r.topic
  UNION SELECT r.app_id, w.app_id FROM writes w JOIN reads r ON w.topic = r.topic),
reach(a, b) AS (
  SELECT app_id, app_id FROM apps
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
comp AS (SELECT a AS app_id, min(b) AS component FROM reach GROUP BY a)
SELECT app_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
