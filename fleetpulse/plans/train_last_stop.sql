SELECT id, lastupdate, laststopid FROM (
  SELECT a.id AS id, a.lastupdate AS lastupdate, a.laststopid AS laststopid,
         row_number() OVER (PARTITION BY a.id ORDER BY a.lastupdate DESC, a.laststopid DESC NULLS LAST) AS rn
  FROM (SELECT attributes AS a FROM vehicle_reports)
  WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL AND a.vtype = 5
) WHERE rn = 1
