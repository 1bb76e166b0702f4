-- uses: samples
SELECT game_id, play_id, a.player_id, event_ms, a.position,
    b.player_id AS opponent_id, b.position AS opponent_position,
    sqrt((a.x_coord - b.x_coord) ** 2 + (a.y_coord - b.y_coord) ** 2) AS distance_yards
FROM samples AS a JOIN samples AS b USING (game_id, play_id, event_ms)
WHERE a.team != b.team AND distance_yards IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id, play_id, event_ms, a.player_id
    ORDER BY round(distance_yards, 6), opponent_id
) = 1
