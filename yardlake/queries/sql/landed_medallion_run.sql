-- uses: silver_landed_tracking
SELECT game_id, play_id,
    list(
        struct_pack(player_id, timestamp, speed_mph, acceleration_m_s2)
        ORDER BY event_ms NULLS FIRST, player_id NULLS FIRST
    ) AS telemetry_history_array,
    round(max(speed_mph)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS max_speed_in_play,
    count(DISTINCT player_id) AS players_tracked
FROM silver_landed_tracking
GROUP BY game_id, play_id
