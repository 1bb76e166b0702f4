-- uses: first_copies
SELECT game_id, play_id, play_status, player_id, player_name, position, team,
    x_coord, y_coord, speed_mph,
    round(acceleration_m_s2::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS acceleration_m_s2,
    heart_rate_bpm, stamina_pct,
    make_timestamp(timestamp // 1000 * 1000000) AS timestamp,
    timestamp AS event_ms,
    if(epoch_us(kafka_timestamp) <= (event_ms + 1000) * 1000, 1, 2) AS load_no
FROM first_copies
WHERE speed_mph BETWEEN 0 AND 30 AND heart_rate_bpm IS NOT NULL
