SELECT * EXCLUDE (text),
    CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS doc
FROM (SELECT *, try(decode(value)) AS text FROM telemetry_topic)
