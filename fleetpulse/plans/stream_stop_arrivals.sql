WITH parsed AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.attributes') = 'OBJECT', false) AS ok
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM feed_messages)),
typed AS (
  SELECT msg_id, received_at, value, j, ok,
    CASE WHEN ok AND json_type(j, '$.attributes.id') = 'VARCHAR' THEN json_extract_string(j, '$.attributes.id') END AS id,
    CASE WHEN ok AND json_type(j, '$.attributes.lineid') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.attributes.lineid')::INTEGER END AS lineid,
    CASE WHEN ok AND json_type(j, '$.attributes.laststopid') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.attributes.laststopid')::INTEGER END AS laststopid,
    CASE WHEN ok AND json_type(j, '$.attributes.isinactive') = 'VARCHAR' THEN json_extract_string(j, '$.attributes.isinactive') END AS isinactive,
    CASE WHEN ok AND json_type(j, '$.attributes.lastupdate') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.attributes.lastupdate')::BIGINT
         WHEN ok AND json_type(j, '$.attributes.lastupdate') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.attributes.lastupdate'), '[0-9]+')
              THEN try_cast(json_extract_string(j, '$.attributes.lastupdate') AS BIGINT) END AS lastupdate
  FROM parsed),
feed_active AS (SELECT * FROM typed WHERE isinactive = 'false' AND id IS NOT NULL AND lastupdate IS NOT NULL)
, triples AS (SELECT DISTINCT id, lastupdate AS t, laststopid, lineid FROM feed_active WHERE laststopid IS NOT NULL),
marked AS (
  SELECT *, lag(laststopid) OVER (PARTITION BY id ORDER BY t, laststopid, lineid ASC NULLS FIRST) AS before FROM triples),
arrivals AS (SELECT id, t, laststopid, lineid FROM marked WHERE before IS NULL OR before <> laststopid),
followed AS (
  SELECT *, lag(t) OVER w AS prev_t, lag(id) OVER w AS prev_id
  FROM arrivals WINDOW w AS (PARTITION BY lineid, laststopid ORDER BY t, id))
SELECT id, t AS arrived_at, laststopid, lineid,
       CASE WHEN lineid IS NOT NULL AND prev_id <> id THEN t - prev_t END AS headway_ms
FROM followed
