-- uses: landed_members
SELECT source_file, line_no, landed_at, field_name,
    CASE
        WHEN field_name IN (
            'game_id', 'play_id', 'play_status', 'player_id', 'player_name', 'position', 'team'
        ) THEN NULL
        WHEN field_name IN ('x_coord', 'y_coord', 'speed_mph', 'acceleration_m_s2', 'stamina_pct')
            THEN if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), NULL, 'mistyped')
        WHEN field_name NOT IN ('heart_rate_bpm', 'timestamp') THEN 'unknown'
        WHEN type NOT IN ('BIGINT', 'UBIGINT') OR try_cast(value AS BIGINT) IS NULL THEN 'mistyped'
        WHEN field_name = 'heart_rate_bpm' AND try_cast(value AS INTEGER) IS NULL THEN 'mistyped'
    END AS reason
FROM landed_members
WHERE type != 'NULL' AND reason IS NOT NULL
