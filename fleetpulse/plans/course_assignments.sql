WITH active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL),
triples AS (SELECT DISTINCT id, lastupdate AS t, lineid, course FROM active),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
                   OR lineid IS DISTINCT FROM lag(lineid) OVER w
                   OR course IS DISTINCT FROM lag(course) OVER w THEN 1 ELSE 0 END AS s
  FROM triples WINDOW w AS (PARTITION BY id ORDER BY t ASC NULLS FIRST, lineid ASC NULLS FIRST, course ASC NULLS FIRST)),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY id ORDER BY t ASC NULLS FIRST, lineid ASC NULLS FIRST, course ASC NULLS FIRST
                         ROWS UNBOUNDED PRECEDING) AS run
  FROM marked)
SELECT id, min(t) AS valid_from, any_value(lineid) AS lineid, any_value(course) AS course,
       max(t) AS valid_to, count(*) AS reports
FROM numbered GROUP BY id, run
