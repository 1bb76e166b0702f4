-- uses: samples
SELECT game_id, play_id, player_id,
    lag(event_ms) OVER (PARTITION BY game_id, play_id, player_id ORDER BY event_ms) AS last_seen_ms,
    event_ms AS next_seen_ms,
    next_seen_ms - last_seen_ms AS gap_ms,
    (gap_ms + 100) // 200 - 1 AS missed_ticks
FROM samples
QUALIFY gap_ms > 500
