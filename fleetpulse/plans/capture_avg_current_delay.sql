WITH capture_msgs AS (
  SELECT capture_file, CASE WHEN json_type(lj) = 'OBJECT' AND json_type(lj, '$.value') = 'VARCHAR'
                            THEN json_extract_string(lj, '$.value') END AS value
  FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS lj FROM capture_lines)
  WHERE NOT regexp_full_match(line, '\s*')),
parsed AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.attributes') = 'OBJECT', false) AS ok
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM capture_msgs)),
typed AS (
  SELECT capture_file, value, j, ok,
    CASE WHEN ok AND json_type(j, '$.attributes.id') = 'VARCHAR' THEN json_extract_string(j, '$.attributes.id') END AS id,
    CASE WHEN ok AND json_type(j, '$.attributes.vtype') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.attributes.vtype')::INTEGER END AS vtype,
    CASE WHEN ok AND json_type(j, '$.attributes.ltype') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.attributes.ltype')::INTEGER END AS ltype,
    CASE WHEN ok AND json_type(j, '$.attributes.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(j, '$.attributes.lat')::DOUBLE END AS lat,
    CASE WHEN ok AND json_type(j, '$.attributes.lng') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(j, '$.attributes.lng')::DOUBLE END AS lng,
    CASE WHEN ok AND json_type(j, '$.attributes.bearing') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(j, '$.attributes.bearing')::DOUBLE END AS bearing,
    CASE WHEN ok AND json_type(j, '$.attributes.lineid') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.attributes.lineid')::INTEGER END AS lineid,
    CASE WHEN ok AND json_type(j, '$.attributes.linename') = 'VARCHAR' THEN json_extract_string(j, '$.attributes.linename') END AS linename,
    CASE WHEN ok AND json_type(j, '$.attributes.routeid') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.attributes.routeid')::INTEGER END AS routeid,
    CASE WHEN ok AND json_type(j, '$.attributes.course') = 'VARCHAR' THEN json_extract_string(j, '$.attributes.course') END AS course,
    CASE WHEN ok AND json_type(j, '$.attributes.lf') = 'VARCHAR' THEN json_extract_string(j, '$.attributes.lf') END AS lf,
    CASE WHEN ok AND json_type(j, '$.attributes.delay') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(j, '$.attributes.delay')::DOUBLE END AS delay,
    CASE WHEN ok AND json_type(j, '$.attributes.laststopid') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.attributes.laststopid')::INTEGER END AS laststopid,
    CASE WHEN ok AND json_type(j, '$.attributes.finalstopid') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.attributes.finalstopid')::INTEGER END AS finalstopid,
    CASE WHEN ok AND json_type(j, '$.attributes.isinactive') = 'VARCHAR' THEN json_extract_string(j, '$.attributes.isinactive') END AS isinactive,
    CASE WHEN ok AND json_type(j, '$.attributes.lastupdate') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.attributes.lastupdate')::BIGINT
         WHEN ok AND json_type(j, '$.attributes.lastupdate') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.attributes.lastupdate'), '[0-9]+')
              THEN try_cast(json_extract_string(j, '$.attributes.lastupdate') AS BIGINT) END AS lastupdate,
    CASE WHEN ok AND json_type(j, '$.attributes.globalid') = 'VARCHAR' THEN json_extract_string(j, '$.attributes.globalid') END AS globalid
  FROM parsed),
cap_active AS (SELECT * FROM typed WHERE isinactive = 'false' AND id IS NOT NULL AND lastupdate IS NOT NULL)
, active AS (
  SELECT a.id AS id, a.lastupdate AS lastupdate, a.delay AS delay
  FROM (SELECT cap_active AS a FROM cap_active)
  WHERE true
), kept AS (
  SELECT * FROM active WHERE lastupdate > (SELECT max(lastupdate) FROM active) - 180000
), latest AS (
  SELECT id, delay, row_number() OVER (PARTITION BY id ORDER BY lastupdate DESC, delay DESC NULLS LAST) AS rn
  FROM kept
)
SELECT avg(delay)::DOUBLE AS average_delay FROM latest WHERE rn = 1
