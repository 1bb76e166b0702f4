SELECT *, CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line, NULL) END AS doc
FROM landed_lines
WHERE regexp_matches(line, '\S')
