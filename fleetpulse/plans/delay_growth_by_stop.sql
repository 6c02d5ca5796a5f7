WITH active AS (
  SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports)
  WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL AND a.laststopid IS NOT NULL),
triples AS (
  SELECT id, lastupdate, laststopid, lineid,
         max(delay) AS delay
  FROM active GROUP BY id, lastupdate, laststopid, lineid),
seq AS (
  SELECT *, lag(laststopid) OVER (PARTITION BY id ORDER BY lastupdate ASC NULLS FIRST, laststopid ASC NULLS FIRST, lineid ASC NULLS FIRST) AS pstop
  FROM triples),
arrivals AS (SELECT id, lastupdate AS arrived_at, laststopid, lineid, delay FROM seq WHERE pstop IS NULL OR pstop <> laststopid),
hops AS (
  SELECT lineid, lag(laststopid) OVER w AS from_stop, laststopid AS to_stop, lag(lineid) OVER w AS plineid,
         arrived_at - lag(arrived_at) OVER w AS travel_ms, delay - lag(delay) OVER w AS change
  FROM arrivals WINDOW w AS (PARTITION BY id ORDER BY arrived_at ASC NULLS FIRST, laststopid ASC NULLS FIRST, lineid ASC NULLS FIRST))
SELECT lineid, from_stop, to_stop, count(*) AS hops, avg(change)::DOUBLE AS avg_delay_change,
       (count(*) FILTER (WHERE change > 0))::DOUBLE / count(*) AS growing_share
FROM hops WHERE lineid IS NOT NULL AND lineid = plineid AND travel_ms <= 1800000 AND change IS NOT NULL
GROUP BY lineid, from_stop, to_stop
