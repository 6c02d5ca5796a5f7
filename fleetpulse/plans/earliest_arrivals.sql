WITH RECURSIVE active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL),
triples AS (SELECT DISTINCT id, lastupdate, laststopid, lineid FROM active WHERE laststopid IS NOT NULL),
seq AS (SELECT *, lag(laststopid) OVER (PARTITION BY id ORDER BY lastupdate, laststopid, lineid NULLS FIRST) AS pstop FROM triples),
arrivals AS (SELECT id, lastupdate AS t, laststopid AS stop, lineid AS line FROM seq WHERE pstop IS NULL OR pstop <> laststopid),
hops AS (
  SELECT lag(stop) OVER w AS from_stop, lag(t) OVER w AS departs, lag(line) OVER w AS pline, stop, t, line
  FROM arrivals WINDOW w AS (PARTITION BY id ORDER BY t, stop, line NULLS FIRST)),
rides AS (SELECT DISTINCT from_stop, departs, stop, t FROM hops WHERE line = pline AND t - departs <= 1800000),
source AS (SELECT stop FROM arrivals GROUP BY stop ORDER BY count(*) DESC, stop LIMIT 1),
reached(stop, t) AS (
  SELECT stop, 1777878000000::BIGINT FROM source
  UNION
  SELECT r.stop, r.t FROM reached p JOIN rides r ON r.from_stop = p.stop AND r.departs >= p.t)
SELECT stop AS stopid, min(t) AS reached_at FROM reached GROUP BY stop
