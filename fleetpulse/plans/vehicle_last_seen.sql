SELECT a.id AS id, max(a.lastupdate) AS lastupdate
FROM (SELECT attributes AS a FROM vehicle_reports)
WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL
GROUP BY a.id
