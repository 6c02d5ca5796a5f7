SELECT capture_file, CASE WHEN json_type(lj) = 'OBJECT' AND json_type(lj, '$.value') = 'VARCHAR'
                          THEN json_extract_string(lj, '$.value') END AS value
FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS lj FROM capture_lines)
WHERE NOT regexp_full_match(line, '\s*')
