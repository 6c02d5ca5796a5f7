WITH active AS (
  SELECT a.id AS id, a.lastupdate AS lastupdate, a.lineid AS lineid
  FROM (SELECT attributes AS a FROM vehicle_reports)
  WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastupdate DESC, lineid DESC NULLS LAST) AS rn
  FROM active
), now AS (SELECT max(lastupdate) AS now FROM active)
SELECT id, lastupdate AS last_seen, now - lastupdate AS silent_ms, lineid
FROM latest, now
WHERE rn = 1 AND lastupdate > now - 3600000 AND lastupdate <= now - 600000
