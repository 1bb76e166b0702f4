-- uses: decoded_routes
SELECT game_id, play_id, play_status, player_id, player_name, position, team,
    x_coord, y_coord, speed_mph,
    round(acceleration_m_s2::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS acceleration_m_s2,
    heart_rate_bpm, stamina_pct,
    make_timestamp(timestamp // 1000 * 1000000) AS timestamp,
    timestamp AS event_ms,
    source_file
FROM (
    SELECT * FROM decoded_routes
    WHERE route = 'files'
    QUALIFY row_number() OVER (
        PARTITION BY game_id, play_id, player_id, timestamp
        ORDER BY source_file, play_status, player_name, position, team,
            x_coord, y_coord, speed_mph, acceleration_m_s2, heart_rate_bpm, stamina_pct
    ) = 1
)
WHERE speed_mph BETWEEN 0 AND 30 AND heart_rate_bpm IS NOT NULL
