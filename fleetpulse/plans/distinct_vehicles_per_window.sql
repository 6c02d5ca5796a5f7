WITH active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL)
SELECT make_timestamp((lastupdate - (lastupdate % 300000)) * 1000) AS window_start,
       count(DISTINCT id) AS vehicles, count(*) AS reports
FROM active GROUP BY 1
