WITH active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL),
times AS (SELECT DISTINCT id, lastupdate AS t FROM active),
gaps AS (SELECT t - lag(t) OVER (PARTITION BY id ORDER BY t) AS g FROM times),
buckets AS (SELECT unnest([0, 5000, 15000, 30000, 60000, 300000, 3600000])::BIGINT AS b),
bounded AS (SELECT b, lead(b) OVER (ORDER BY b) AS e FROM buckets)
SELECT b AS bucket_start_ms,
       (SELECT count(*) FROM gaps WHERE g IS NOT NULL AND g >= b AND (e IS NULL OR g < e)) AS gaps
FROM bounded
