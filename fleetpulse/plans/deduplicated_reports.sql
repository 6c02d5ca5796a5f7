WITH flat AS (SELECT report_id, received_at, a.* FROM (SELECT report_id, received_at, attributes AS a FROM vehicle_reports)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id, vtype, ltype, lat, lng, bearing, lineid, linename, routeid, course, lf, delay, laststopid, finalstopid, isinactive, lastupdate, globalid ORDER BY report_id) AS rn FROM flat)
SELECT report_id, received_at, id, vtype, ltype, lat, lng, bearing, lineid, linename, routeid, course, lf, delay, laststopid, finalstopid, isinactive, lastupdate, globalid FROM ranked WHERE rn = 1
