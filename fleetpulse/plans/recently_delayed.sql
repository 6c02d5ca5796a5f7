WITH active AS (
  SELECT a.id AS id, a.lastupdate AS lastupdate, a.delay AS delay
  FROM (SELECT attributes AS a FROM vehicle_reports)
  WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL
)
SELECT id, max(lastupdate) AS lastupdate FROM active
WHERE lastupdate > (SELECT max(lastupdate) FROM active) - 180000 AND delay > 0
GROUP BY id ORDER BY lastupdate DESC, id ASC LIMIT 5
