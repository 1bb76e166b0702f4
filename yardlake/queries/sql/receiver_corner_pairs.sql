-- uses: samples
SELECT game_id, play_id, event_ms, a.player_id AS receiver_id, b.player_id AS defender_id,
    sqrt((a.x_coord - b.x_coord) ** 2 + (a.y_coord - b.y_coord) ** 2) AS distance_yards,
    row_number() OVER (
        PARTITION BY game_id, play_id, event_ms, receiver_id
        ORDER BY round(distance_yards, 6), defender_id
    )::INTEGER AS closeness
FROM samples AS a JOIN samples AS b USING (game_id, play_id, event_ms)
WHERE a.position = 'WR' AND b.position = 'CB'
