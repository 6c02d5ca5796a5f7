WITH counts AS (SELECT attributes.id AS id, count(*) AS reports FROM vehicle_reports WHERE attributes.id IS NOT NULL GROUP BY 1)
SELECT id, reports, reports / (SELECT sum(reports) FROM counts)::DOUBLE AS share FROM counts
ORDER BY reports DESC, id ASC LIMIT 10
