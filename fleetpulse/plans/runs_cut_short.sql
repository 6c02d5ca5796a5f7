WITH entries AS (
  SELECT DISTINCT a.id, a.lastupdate, a.lineid, a.course, a.finalstopid, a.laststopid FROM (SELECT attributes AS a FROM past_reports)
  WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL AND a.lineid IS NOT NULL
    AND a.course IS NOT NULL AND a.finalstopid IS NOT NULL AND a.laststopid IS NOT NULL),
marked AS (
  SELECT *, coalesce(lineid = lag(lineid) OVER w AND course = lag(course) OVER w AND finalstopid = lag(finalstopid) OVER w
                     AND lastupdate - lag(lastupdate) OVER w <= 600000, false) AS goes_on
  FROM entries WINDOW w AS (PARTITION BY id ORDER BY lastupdate, lineid, course, finalstopid, laststopid)),
numbered AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY id ORDER BY lastupdate, lineid, course, finalstopid, laststopid
                                                ROWS UNBOUNDED PRECEDING) AS run
  FROM marked)
SELECT id, min(lastupdate) AS started_at, lineid, course, finalstopid, max(lastupdate) AS ended_at,
       max(struct_pack(t := lastupdate, s := laststopid)).s AS ended_stop
FROM numbered GROUP BY id, run, lineid, course, finalstopid
HAVING count(DISTINCT laststopid) >= 2 AND NOT bool_or(laststopid = finalstopid)
   AND max(lastupdate) < (SELECT max(lastupdate) FROM entries) - 600000
