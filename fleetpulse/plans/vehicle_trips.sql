WITH active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL),
times AS (SELECT id, lastupdate AS t, max(laststopid) AS stop FROM active GROUP BY id, lastupdate),
marked AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 600000 THEN 1 ELSE 0 END AS s
  FROM times WINDOW w AS (PARTITION BY id ORDER BY t)),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY t ROWS UNBOUNDED PRECEDING) AS trip FROM marked)
SELECT id, min(t) AS trip_start, max(t) AS trip_end, count(*) AS reports,
       list(stop ORDER BY t ASC)[1] AS first_stop, list(stop ORDER BY t DESC)[1] AS last_stop
FROM numbered GROUP BY id, trip
