WITH active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL),
triples AS (SELECT DISTINCT id, lastupdate, laststopid, lineid FROM active WHERE laststopid IS NOT NULL),
seq AS (SELECT *, lag(laststopid) OVER (PARTITION BY id ORDER BY lastupdate ASC NULLS FIRST, laststopid ASC NULLS FIRST, lineid ASC NULLS FIRST) AS pstop FROM triples),
arrivals AS (SELECT id, lastupdate AS arrived_at, laststopid, lineid FROM seq WHERE pstop IS NULL OR pstop <> laststopid)
SELECT id, arrived_at, laststopid, lineid FROM arrivals
