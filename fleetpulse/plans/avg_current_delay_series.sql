WITH active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL),
spread AS (
  SELECT id, lastupdate, delay, (ceil(lastupdate / 60000.0)::BIGINT * 60000) + k * 60000 AS m
  FROM active, (SELECT unnest([0, 1, 2]) AS k)),
kept AS (SELECT * FROM spread WHERE lastupdate > m - 180000 AND lastupdate <= m),
latest AS (
  SELECT m, id, delay, row_number() OVER (PARTITION BY m, id ORDER BY lastupdate DESC, delay DESC NULLS LAST) AS rn
  FROM kept)
SELECT make_timestamp(m * 1000) AS minute, count(*) AS vehicles, avg(delay)::DOUBLE AS average_delay
FROM latest WHERE rn = 1 GROUP BY m
