WITH states AS (
  SELECT DISTINCT a.id AS id, a.lastupdate AS t, CASE WHEN a.isinactive = 'true' THEN 1 ELSE 0 END AS st
  FROM (SELECT attributes AS a FROM vehicle_reports)
  WHERE a.id IS NOT NULL AND a.lastupdate IS NOT NULL AND a.isinactive IN ('false', 'true')),
seq AS (
  SELECT id, t, st, lag(t) OVER w AS pt, lag(st) OVER w AS pst
  FROM states WINDOW w AS (PARTITION BY id ORDER BY t, st))
SELECT id, pt AS last_active, t AS first_inactive FROM seq WHERE st = 1 AND pst = 0
