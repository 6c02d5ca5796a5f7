WITH active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL),
times AS (SELECT DISTINCT id, lastupdate AS t FROM active),
ranked AS (SELECT id, t, row_number() OVER (PARTITION BY id ORDER BY t DESC) AS rn FROM times),
per_vehicle AS (
  SELECT id, max(t) FILTER (WHERE rn = 1) AS newest, max(t) FILTER (WHERE rn = 2) AS previous
  FROM ranked GROUP BY id)
SELECT count(*) AS vehicles, count(previous) AS vehicles_with_gap,
       avg(newest - previous)::DOUBLE AS average_time_between_reports
FROM per_vehicle
