WITH active AS (
  SELECT a.id AS id, a.lastupdate AS lastupdate, a.delay AS delay, a.lineid AS lineid
  FROM (SELECT attributes AS a FROM vehicle_reports)
  WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastupdate DESC, delay DESC NULLS LAST,
                                                    lineid DESC NULLS LAST) AS rn
  FROM active
), ranked AS (
  SELECT lineid, id, delay, lastupdate,
         row_number() OVER (PARTITION BY lineid ORDER BY delay DESC, id ASC) AS rank
  FROM latest WHERE rn = 1 AND delay > 0 AND lineid IS NOT NULL
)
SELECT lineid, rank::INTEGER AS rank, id, delay, lastupdate FROM ranked WHERE rank <= 3
