WITH active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL),
times AS (SELECT DISTINCT id, lastupdate AS t FROM active),
gaps AS (SELECT id, t - lag(t) OVER (PARTITION BY id ORDER BY t) AS g FROM times)
SELECT id, count(*) AS gaps, avg(g)::DOUBLE AS avg_gap_ms, min(g) AS min_gap_ms, max(g) AS max_gap_ms,
       count(*) FILTER (WHERE g > 60000) AS long_gaps
FROM gaps WHERE g IS NOT NULL GROUP BY id
