WITH active AS (SELECT DISTINCT * FROM (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL))
SELECT lineid, make_timestamp((lastupdate - (lastupdate % 3600000)) * 1000) AS hour, count(*) AS reports,
       count(DISTINCT id) AS vehicles, avg(delay)::DOUBLE AS avg_delay, max(delay) AS max_delay,
       CASE WHEN count(delay) > 0 THEN (count(*) FILTER (WHERE delay > 0))::DOUBLE / count(delay) END AS delayed_share
FROM active GROUP BY ALL
