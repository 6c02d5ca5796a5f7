WITH vals AS (SELECT DISTINCT * FROM (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL) WHERE delay IS NOT NULL),
ranked AS (SELECT lineid, delay, row_number() OVER (PARTITION BY lineid ORDER BY delay) AS r,
                  count(*) OVER (PARTITION BY lineid) AS n FROM vals)
SELECT lineid, max(n) AS reports,
       min(delay) FILTER (WHERE r = ceil(n * 50 / 100.0)) AS p50,
       min(delay) FILTER (WHERE r = ceil(n * 90 / 100.0)) AS p90,
       min(delay) FILTER (WHERE r = ceil(n * 99 / 100.0)) AS p99
FROM ranked GROUP BY lineid
