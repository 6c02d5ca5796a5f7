WITH times AS (
  SELECT DISTINCT a.id AS id, a.lastupdate AS t
  FROM (SELECT attributes AS a FROM vehicle_reports)
  WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL
), ranked AS (
  SELECT id, t, row_number() OVER (PARTITION BY id ORDER BY t DESC) AS rn FROM times
), per_vehicle AS (
  SELECT id, max(t) FILTER (WHERE rn = 1) AS newest, max(t) FILTER (WHERE rn = 2) AS previous
  FROM ranked GROUP BY id
), chosen AS (
  SELECT * FROM per_vehicle ORDER BY newest DESC, id ASC LIMIT 10
)
SELECT avg(newest - previous)::DOUBLE AS average_time_between_reports FROM chosen
