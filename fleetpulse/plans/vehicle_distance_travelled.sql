WITH active AS (SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL),
points AS (SELECT DISTINCT id, lastupdate AS t, lat, lng FROM active WHERE lat IS NOT NULL AND lng IS NOT NULL),
seq AS (
  SELECT id, lat, lng, lag(lat) OVER w AS plat, lag(lng) OVER w AS plng
  FROM points WINDOW w AS (PARTITION BY id ORDER BY t, lat, lng)),
steps AS (
  SELECT id, CASE WHEN plat IS NULL THEN NULL ELSE
    2 * 6371.0088 * asin(sqrt(least(1.0,
      pow(sin(radians(lat - plat) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lng - plng) / 2), 2))))
    END AS d
  FROM seq)
SELECT id, count(*) AS points, coalesce(sum(d), 0.0) AS distance_km FROM steps GROUP BY id
