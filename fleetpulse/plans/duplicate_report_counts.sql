WITH flat AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.id IS NOT NULL),
per_report AS (SELECT id, vtype, ltype, lat, lng, bearing, lineid, linename, routeid, course, lf, delay, laststopid, finalstopid, isinactive, lastupdate, globalid, count(*) AS copies FROM flat GROUP BY ALL),
per_time AS (SELECT id, lastupdate, count(*) AS reports, sum(copies) AS rows FROM per_report GROUP BY id, lastupdate)
SELECT id, sum(rows)::BIGINT AS rows, sum(reports)::BIGINT AS reports, (sum(rows) - sum(reports))::BIGINT AS repeated,
       count(*) FILTER (WHERE lastupdate IS NOT NULL AND reports >= 2) AS conflicting_times
FROM per_time GROUP BY id
