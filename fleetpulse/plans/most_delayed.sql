WITH latest AS (
  SELECT id, lastupdate, delay FROM (
    SELECT a.id AS id, a.lastupdate AS lastupdate, a.delay AS delay,
           row_number() OVER (PARTITION BY a.id ORDER BY a.lastupdate DESC, a.delay DESC NULLS LAST) AS rn
    FROM (SELECT attributes AS a FROM vehicle_reports)
    WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL
  ) WHERE rn = 1
)
SELECT id, lastupdate, delay FROM latest WHERE delay > 0
ORDER BY delay DESC, id ASC LIMIT 5
