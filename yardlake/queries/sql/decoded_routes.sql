-- uses: topic_documents, landed_documents
SELECT
    doc ->> 'game_id' AS game_id,
    doc ->> 'play_id' AS play_id,
    doc ->> 'play_status' AS play_status,
    doc ->> 'player_id' AS player_id,
    doc ->> 'player_name' AS player_name,
    doc ->> 'position' AS position,
    doc ->> 'team' AS team,
    if(json_type(doc, 'x_coord') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        try_cast(doc ->> 'x_coord' AS DOUBLE), NULL) AS x_coord,
    if(json_type(doc, 'y_coord') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        try_cast(doc ->> 'y_coord' AS DOUBLE), NULL) AS y_coord,
    if(json_type(doc, 'speed_mph') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        try_cast(doc ->> 'speed_mph' AS DOUBLE), NULL) AS speed_mph,
    if(json_type(doc, 'acceleration_m_s2') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        try_cast(doc ->> 'acceleration_m_s2' AS DOUBLE), NULL) AS acceleration_m_s2,
    if(json_type(doc, 'heart_rate_bpm') IN ('BIGINT', 'UBIGINT'),
        try_cast(doc ->> 'heart_rate_bpm' AS INTEGER), NULL) AS heart_rate_bpm,
    if(json_type(doc, 'stamina_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        try_cast(doc ->> 'stamina_pct' AS DOUBLE), NULL) AS stamina_pct,
    if(json_type(doc, 'timestamp') IN ('BIGINT', 'UBIGINT'),
        try_cast(doc ->> 'timestamp' AS BIGINT), NULL) AS timestamp,
    *
FROM (
    SELECT 'topic' AS route, doc, timestamp AS kafka_timestamp, topic, "partition", "offset"
    FROM topic_documents
    UNION ALL BY NAME
    SELECT 'files' AS route, doc, source_file, line_no FROM landed_documents
)
