WITH active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL)
SELECT id, list_sort(list(DISTINCT lastupdate)) AS times FROM active GROUP BY id
