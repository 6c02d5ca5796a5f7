SELECT id, report_id, lastupdate, vtype, ltype, lat, lng, bearing, lineid, linename, routeid,
       course, lf, delay, laststopid, finalstopid, globalid
FROM (
  SELECT report_id, a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.lastupdate DESC, report_id DESC) AS rn
  FROM (SELECT report_id, attributes AS a FROM vehicle_reports)
  WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL
) WHERE rn = 1
