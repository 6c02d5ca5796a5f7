WITH active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL),
triples AS (SELECT DISTINCT id, lastupdate, laststopid, lineid FROM active WHERE laststopid IS NOT NULL),
seq AS (SELECT *, lag(laststopid) OVER (PARTITION BY id ORDER BY lastupdate, laststopid, lineid NULLS FIRST) AS pstop FROM triples),
arrivals AS (SELECT id, lastupdate AS t, laststopid AS stop, lineid AS line FROM seq WHERE pstop IS NULL OR pstop <> laststopid),
lines AS (SELECT DISTINCT stop, line FROM arrivals WHERE line IS NOT NULL),
changes AS (
  SELECT a.stop, a.line AS from_line, l.line AS to_line, a.t, min(b.t) FILTER (b.t >= a.t) AS next_t,
         coalesce(bool_or(b.t BETWEEN a.t - 120000 AND a.t - 1), false) AS missed
  FROM arrivals a JOIN lines l ON l.stop = a.stop AND l.line <> a.line
  LEFT JOIN arrivals b ON b.stop = a.stop AND b.line = l.line AND b.id <> a.id
  GROUP BY a.id, a.t, a.stop, a.line, l.line)
SELECT stop AS stopid, from_line AS from_lineid, to_line AS to_lineid, count(*) AS changes, count(next_t) AS connected,
       median(next_t - t)::DOUBLE AS median_wait_ms, count(*) FILTER (missed) AS just_missed
FROM changes GROUP BY ALL
