WITH active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL),
triples AS (SELECT DISTINCT id, lastupdate AS t, laststopid, routeid FROM active WHERE laststopid IS NOT NULL AND routeid IS NOT NULL),
marked AS (
  SELECT *, lag(laststopid) OVER w AS stop_before, lag(routeid) OVER w AS route_before
  FROM triples WINDOW w AS (PARTITION BY id ORDER BY t, laststopid, routeid)),
arrivals AS (SELECT id, t, laststopid, routeid FROM marked
             WHERE stop_before IS NULL OR stop_before <> laststopid OR route_before <> routeid),
led AS (
  SELECT a.*, b.id AS leader_id, a.t - b.t AS gap
  FROM arrivals a LEFT JOIN arrivals b
    ON a.routeid = b.routeid AND a.laststopid = b.laststopid AND a.id <> b.id AND b.t < a.t AND b.t >= a.t - 120000
  QUALIFY row_number() OVER (PARTITION BY a.id, a.t, a.laststopid, a.routeid ORDER BY b.t DESC NULLS LAST, b.id) = 1),
changes AS (
  SELECT *, CASE WHEN leader_id = lag(leader_id) OVER w AND routeid = lag(routeid) OVER w THEN 0 ELSE 1 END AS s
  FROM led WINDOW w AS (PARTITION BY id ORDER BY t, laststopid, routeid)),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY t, laststopid, routeid ROWS UNBOUNDED PRECEDING) AS bunch FROM changes)
SELECT id, min(t) AS started_at, leader_id, routeid, max(t) AS ended_at, count(*) AS stops, min(gap) AS min_gap_ms
FROM numbered WHERE leader_id IS NOT NULL GROUP BY id, bunch, leader_id, routeid HAVING count(*) >= 3
