-- apps downstream of each source topic, with the fewest hops
WITH RECURSIVE writes AS (SELECT DISTINCT app_id, unnest(sinks) AS topic FROM apps),
reads AS (SELECT DISTINCT app_id, unnest(sources) AS topic FROM apps),
edges AS (SELECT DISTINCT w.app_id AS node, r.app_id AS nxt FROM writes w JOIN reads r ON w.topic = r.topic),
reach(topic, app_id, hops) AS (
  SELECT topic, app_id, 1 FROM reads
  UNION
  SELECT r.topic, e.nxt, r.hops + 1
  FROM reach r JOIN edges e ON e.node = r.app_id
  WHERE r.hops < (SELECT count(*) FROM apps))
SELECT topic, app_id, min(hops)::INTEGER AS hops FROM reach GROUP BY topic, app_id
