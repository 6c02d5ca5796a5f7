WITH active AS (
  SELECT a.id AS id, a.lastupdate AS lastupdate, a.delay AS delay
  FROM (SELECT attributes AS a FROM vehicle_reports)
  WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL
), kept AS (
  SELECT * FROM active WHERE lastupdate > (SELECT max(lastupdate) FROM active) - 180000
), latest AS (
  SELECT id, delay, row_number() OVER (PARTITION BY id ORDER BY lastupdate DESC, delay DESC NULLS LAST) AS rn
  FROM kept
)
SELECT avg(delay)::DOUBLE AS average_delay FROM latest WHERE rn = 1
