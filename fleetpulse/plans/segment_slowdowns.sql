WITH active AS (SELECT a.* FROM (SELECT attributes AS a FROM past_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL),
triples AS (SELECT DISTINCT id, lastupdate, laststopid, lineid FROM active WHERE laststopid IS NOT NULL),
seq AS (SELECT *, lag(laststopid) OVER (PARTITION BY id ORDER BY lastupdate ASC NULLS FIRST, laststopid ASC NULLS FIRST, lineid ASC NULLS FIRST) AS pstop FROM triples),
arrivals AS (SELECT id, lastupdate AS arrived_at, laststopid, lineid FROM seq WHERE pstop IS NULL OR pstop <> laststopid),
hops AS (
  SELECT lineid, lag(laststopid) OVER w AS from_stop, laststopid AS to_stop, lag(lineid) OVER w AS plineid,
         lag(arrived_at) OVER w AS departed_at, arrived_at - lag(arrived_at) OVER w AS travel_ms
  FROM arrivals WINDOW w AS (PARTITION BY id ORDER BY arrived_at ASC NULLS FIRST, laststopid ASC NULLS FIRST, lineid ASC NULLS FIRST)),
medians AS (
  SELECT lineid, from_stop, to_stop, (departed_at // 3600000 % 24)::INT AS hour,
         count(*) FILTER (departed_at >= 1777593600000) AS current_hops, count(*) FILTER (departed_at < 1777593600000) AS usual_hops,
         median(travel_ms) FILTER (departed_at >= 1777593600000) AS current_ms, median(travel_ms) FILTER (departed_at < 1777593600000) AS usual_ms
  FROM hops WHERE lineid = plineid AND travel_ms <= 1800000 GROUP BY ALL)
SELECT *, CASE WHEN usual_ms <> 0 THEN current_ms / usual_ms END AS slowdown FROM medians WHERE current_hops > 0 AND usual_hops > 0
