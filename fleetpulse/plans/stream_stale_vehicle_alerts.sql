WITH parsed AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.attributes') = 'OBJECT', false) AS ok
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM feed_messages)),
typed AS (
  SELECT msg_id, received_at, value, j, ok,
    CASE WHEN ok AND json_type(j, '$.attributes.id') = 'VARCHAR' THEN json_extract_string(j, '$.attributes.id') END AS id,
    CASE WHEN ok AND json_type(j, '$.attributes.isinactive') = 'VARCHAR' THEN json_extract_string(j, '$.attributes.isinactive') END AS isinactive,
    CASE WHEN ok AND json_type(j, '$.attributes.lastupdate') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.attributes.lastupdate')::BIGINT
         WHEN ok AND json_type(j, '$.attributes.lastupdate') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.attributes.lastupdate'), '[0-9]+')
              THEN try_cast(json_extract_string(j, '$.attributes.lastupdate') AS BIGINT) END AS lastupdate
  FROM parsed),
feed_active AS (SELECT * FROM typed WHERE isinactive = 'false' AND id IS NOT NULL AND lastupdate IS NOT NULL)
, arrivals AS (SELECT DISTINCT id, received_at AS t FROM feed_active),
followed AS (SELECT *, lead(t) OVER (PARTITION BY id ORDER BY t) AS next FROM arrivals)
SELECT id, t AS silent_since FROM followed
WHERE coalesce(next, (SELECT max(received_at) FROM feed_messages)) - t > INTERVAL 600000 MILLISECONDS
