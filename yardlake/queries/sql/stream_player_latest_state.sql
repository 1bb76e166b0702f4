-- uses: live_samples
SELECT player_id, event_ms, game_id, play_id, play_status,
    x_coord, y_coord, speed_mph, heart_rate_bpm, stamina_pct
FROM live_samples
QUALIFY row_number() OVER (
    PARTITION BY player_id ORDER BY event_ms DESC, "partition" DESC, "offset" DESC
) = 1
