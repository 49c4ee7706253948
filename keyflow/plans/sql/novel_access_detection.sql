-- requests after the cutoff whose (principal, resource, operation) never occurred before it
WITH base AS (SELECT DISTINCT principal, resource_type, resource_name, operation FROM access_requests
              WHERE "timestamp" < TIMESTAMPTZ '2026-06-13 00:00:00+00'),
recent AS (SELECT * FROM access_requests WHERE "timestamp" >= TIMESTAMPTZ '2026-06-13 00:00:00+00'),
novel AS (SELECT r.* FROM recent r ANTI JOIN base b ON r.principal = b.principal AND r.resource_type = b.resource_type
          AND r.resource_name IS NOT DISTINCT FROM b.resource_name AND r.operation = b.operation)
SELECT request_id, "timestamp", principal, resource_type, resource_name, operation,
       row_number() OVER (PARTITION BY principal, resource_type, resource_name, operation ORDER BY "timestamp", request_id) = 1 AS first_time
FROM novel
