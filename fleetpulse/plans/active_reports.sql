SELECT report_id, received_at, a.id AS id, a.vtype AS vtype, a.ltype AS ltype, a.lat AS lat, a.lng AS lng,
       a.bearing AS bearing, a.lineid AS lineid, a.linename AS linename, a.routeid AS routeid, a.course AS course,
       a.lf AS lf, a.delay AS delay, a.laststopid AS laststopid, a.finalstopid AS finalstopid,
       a.lastupdate AS lastupdate, a.globalid AS globalid
FROM (SELECT report_id, received_at, attributes AS a FROM vehicle_reports)
WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL
