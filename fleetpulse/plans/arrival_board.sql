WITH RECURSIVE today_entries AS (
  SELECT DISTINCT id, lastupdate AS t, routeid AS route, finalstopid AS terminus, laststopid AS stop
  FROM (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL) WHERE routeid IS NOT NULL AND finalstopid IS NOT NULL AND laststopid IS NOT NULL),
today_arrivals AS (
  SELECT * FROM today_entries
  QUALIFY (route, terminus, stop) IS DISTINCT FROM lag((route, terminus, stop)) OVER (PARTITION BY id ORDER BY t, route, terminus, stop)),
past_entries AS (
  SELECT DISTINCT id, lastupdate AS t, routeid AS route, finalstopid AS terminus, laststopid AS stop
  FROM (SELECT a.* FROM (SELECT attributes AS a FROM past_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL) WHERE routeid IS NOT NULL AND finalstopid IS NOT NULL AND laststopid IS NOT NULL),
past_arrivals AS (
  SELECT * FROM past_entries
  QUALIFY (route, terminus, stop) IS DISTINCT FROM lag((route, terminus, stop)) OVER (PARTITION BY id ORDER BY t, route, terminus, stop)),
steps AS (
  SELECT route, terminus, lag(route) OVER w AS proute, lag(terminus) OVER w AS pterminus, lag(stop) OVER w AS from_stop, stop, t - lag(t) OVER w AS ms
  FROM past_arrivals WINDOW w AS (PARTITION BY id ORDER BY t, route, terminus, stop)),
links AS (
  SELECT route, terminus, from_stop, stop, median(ms) AS ms FROM steps
  WHERE route = proute AND terminus = pterminus AND ms <= 1800000 GROUP BY route, terminus, from_stop, stop
  QUALIFY row_number() OVER (PARTITION BY route, terminus, from_stop ORDER BY count(*) DESC, stop) = 1),
in_service AS (SELECT id FROM today_entries GROUP BY id HAVING max(t) > (SELECT max(t) FROM today_entries) - 180000),
walk(id, route, terminus, stop, due, seen) AS (
  SELECT id, route, terminus, stop, t::DOUBLE, [stop] FROM today_arrivals WHERE id IN (SELECT id FROM in_service)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY t DESC, route DESC, terminus DESC, stop DESC) = 1
  UNION ALL
  SELECT w.id, w.route, w.terminus, l.stop, w.due + l.ms, list_append(w.seen, l.stop)
  FROM walk w JOIN links l ON l.route = w.route AND l.terminus = w.terminus AND l.from_stop = w.stop
  WHERE w.stop <> w.terminus AND NOT list_contains(w.seen, l.stop))
SELECT id, stop AS stopid, route AS routeid, floor(due)::BIGINT AS expected_at FROM walk WHERE len(seen) > 1
