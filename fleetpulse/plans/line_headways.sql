WITH active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL),
triples AS (SELECT DISTINCT id, lastupdate, laststopid, lineid FROM active WHERE laststopid IS NOT NULL),
seq AS (SELECT *, lag(laststopid) OVER (PARTITION BY id ORDER BY lastupdate ASC NULLS FIRST, laststopid ASC NULLS FIRST, lineid ASC NULLS FIRST) AS pstop FROM triples),
arrivals AS (SELECT id, lastupdate AS arrived_at, laststopid, lineid FROM seq WHERE pstop IS NULL OR pstop <> laststopid),
seq2 AS (
  SELECT lineid, laststopid, id, arrived_at, lag(id) OVER w AS pid, lag(arrived_at) OVER w AS pat
  FROM arrivals WHERE lineid IS NOT NULL WINDOW w AS (PARTITION BY lineid, laststopid ORDER BY arrived_at, id)),
hw AS (SELECT *, CASE WHEN pid IS NOT NULL AND pid <> id THEN arrived_at - pat END AS h FROM seq2)
SELECT lineid, laststopid, count(*) AS arrivals, count(h) AS headways, avg(h)::DOUBLE AS avg_headway_ms,
       min(h) AS min_headway_ms, max(h) AS max_headway_ms
FROM hw GROUP BY lineid, laststopid
