SELECT DISTINCT a.id AS id, a.bearing AS bearing, a.lastupdate AS lastupdate
FROM (SELECT attributes AS a FROM vehicle_reports)
WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL
  AND (a.bearing BETWEEN 0 AND 45 OR a.bearing BETWEEN 315 AND 360)
