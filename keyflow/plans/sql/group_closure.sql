-- users reachable from each directory group through nested groups, at the least depth
WITH RECURSIVE entries AS (
  SELECT group_name, unnest(list_distinct(members)) AS m FROM directory_groups),
user_members AS (
  SELECT DISTINCT group_name, 'User:' || regexp_replace(regexp_extract(m, '^\s*(?i:uid)=([^,]*)', 1), '^\s+|\s+$', '', 'g') AS principal
  FROM entries WHERE regexp_matches(m, '^\s*(?i:uid)=')),
group_members AS (
  SELECT DISTINCT e.group_name, regexp_replace(regexp_extract(e.m, '^\s*(?i:cn)=([^,]*)', 1), '^\s+|\s+$', '', 'g') AS member_group
  FROM entries e
  WHERE regexp_matches(e.m, '^\s*(?i:cn)=')
    AND regexp_replace(regexp_extract(e.m, '^\s*(?i:cn)=([^,]*)', 1), '^\s+|\s+$', '', 'g') IN (SELECT group_name FROM directory_groups)),
reach(src, node, hops) AS (
  SELECT group_name, group_name, 0 FROM (SELECT group_name FROM user_members UNION SELECT group_name FROM group_members)
  UNION
  SELECT r.src, g.member_group, r.hops + 1
  FROM reach r JOIN group_members g ON g.group_name = r.node
  WHERE r.hops < (SELECT count(*) FROM directory_groups))
SELECT r.src AS group_name, u.principal, min(r.hops)::INTEGER AS depth
FROM reach r JOIN user_members u ON u.group_name = r.node
GROUP BY r.src, u.principal
