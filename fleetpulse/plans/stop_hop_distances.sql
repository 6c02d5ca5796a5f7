WITH RECURSIVE active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL),
triples AS (SELECT DISTINCT id, lastupdate, laststopid, lineid FROM active WHERE laststopid IS NOT NULL),
seq AS (SELECT *, lag(laststopid) OVER (PARTITION BY id ORDER BY lastupdate ASC NULLS FIRST, laststopid ASC NULLS FIRST, lineid ASC NULLS FIRST) AS pstop FROM triples),
arrivals AS (SELECT id, lastupdate AS arrived_at, laststopid, lineid FROM seq WHERE pstop IS NULL OR pstop <> laststopid),
hops AS (
  SELECT lineid, lag(laststopid) OVER w AS from_stop, laststopid AS to_stop, lag(lineid) OVER w AS plineid,
         arrived_at - lag(arrived_at) OVER w AS travel_ms
  FROM arrivals WINDOW w AS (PARTITION BY id ORDER BY arrived_at ASC NULLS FIRST, laststopid ASC NULLS FIRST, lineid ASC NULLS FIRST)),
links AS (SELECT DISTINCT from_stop AS src, to_stop AS dst FROM hops WHERE lineid IS NOT NULL AND lineid = plineid),
counts AS (SELECT laststopid AS v, count(*) AS n FROM arrivals GROUP BY laststopid),
src AS (SELECT v FROM counts ORDER BY n DESC, v ASC LIMIT 1), walk(v, hops) AS (
  SELECT v, 0 FROM src
  UNION
  SELECT l.dst, w.hops + 1 FROM walk w JOIN links l ON w.v = l.src
  WHERE w.hops + 1 < (SELECT count(*) FROM counts) AND l.src <> l.dst)
SELECT v::INTEGER AS stopid, min(hops)::INTEGER AS hops FROM walk GROUP BY v
