SELECT max(a.lastupdate) AS newest_time
FROM (SELECT attributes AS a FROM vehicle_reports)
WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL
