-- uses: samples
SELECT game_id, play_id, event_ms // 5000 * 5000 AS bucket_start_ms,
    list(
        struct_pack(player_id, event_ms, speed_mph, acceleration_m_s2) ORDER BY event_ms, player_id
    ) AS history,
    max(speed_mph) AS max_speed_mph,
    count(DISTINCT player_id) AS players_tracked
FROM samples
GROUP BY ALL
