-- hourly requests of super users by operation and resource type
SELECT make_timestamp((epoch_us(r."timestamp") // 3600000000) * 3600000000) AS hour,
       r.principal, r.operation, r.resource_type, count(*) AS requests, count(DISTINCT r.resource_name) AS resources
FROM access_requests r SEMI JOIN super_users s ON r.principal = s.principal AND r.scope = s.scope
GROUP BY ALL
