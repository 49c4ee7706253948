-- requests per principal in one-hour windows sliding every 15 minutes, with the ratio to the principal's mean
WITH r AS (SELECT *, epoch_us("timestamp") AS us FROM access_requests),
w AS (
  SELECT r.*, ((us // 900000000) - k) * 900000000 AS ws
  FROM r, range(0, 4) t(k)),
counts AS (
  SELECT principal, ws, count(*) AS requests, count(DISTINCT (resource_type, resource_name)) AS resources,
         count(DISTINCT host) AS hosts
  FROM w WHERE ws + 3600000000 > us
  GROUP BY principal, ws)
SELECT principal, make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       requests, resources, hosts, requests / avg(requests) OVER (PARTITION BY principal) AS burst
FROM counts
