WITH RECURSIVE docs AS (
  SELECT n, received_at, j FROM (SELECT *, row_number() OVER () AS n, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM feed_messages)
  WHERE json_type(j) = 'OBJECT'),
members(n, received_at, path, j) AS (
  SELECT n, received_at, e.key, e.value FROM docs, json_each(docs.j) AS e
  UNION ALL
  SELECT m.n, m.received_at, m.path || '.' || e.key, e.value
  FROM (SELECT * FROM members WHERE json_type(j) = 'OBJECT') AS m, json_each(m.j) AS e),
typed AS (
  SELECT *, CASE json_type(j) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                              WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM members),
declared(path, json_type) AS (
  SELECT unnest(['geometry', 'geometry.spatialReference', 'attributes']), 'object'
  UNION ALL
  SELECT unnest(['geometry.x', 'geometry.y', 'geometry.spatialReference.wkid']), 'number'
  UNION ALL
  SELECT 'attributes.' || unnest(['vtype', 'ltype', 'lat', 'lng', 'bearing', 'lineid', 'routeid', 'delay', 'laststopid', 'finalstopid', 'lastupdate']), 'number'
  UNION ALL
  SELECT 'attributes.' || unnest(['id', 'linename', 'course', 'lf', 'isinactive', 'globalid', 'lastupdate']), 'string')
SELECT path, json_type,
       EXISTS (SELECT 1 FROM declared d WHERE d.path = t.path AND (t.json_type = 'null' OR d.json_type = t.json_type)) AS expected,
       count(DISTINCT n) AS messages, min(received_at) AS first_at, max(received_at) AS last_at
FROM typed t GROUP BY path, json_type
