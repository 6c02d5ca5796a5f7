WITH active AS (
  SELECT a.id AS id, a.lastupdate AS lastupdate, a.vtype AS vtype
  FROM (SELECT attributes AS a FROM vehicle_reports)
  WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastupdate DESC, vtype DESC NULLS LAST) AS rn
  FROM active
)
SELECT vtype, count(*) AS vehicles FROM latest
WHERE rn = 1 AND lastupdate > (SELECT max(lastupdate) FROM active) - 180000
GROUP BY vtype
