-- uses: samples
SELECT a.game_id, a.play_id, make_timestamp(a.event_ms // 1000 * 1000000) AS timestamp,
    sqrt((a.x_coord - b.x_coord) ** 2 + (a.y_coord - b.y_coord) ** 2) AS separation_yards,
    md5(a.game_id) AS game_sk,
    md5(a.game_id || '||' || a.play_id) AS play_sk,
    md5(a.player_id) AS offensive_player_sk,
    md5(b.player_id) AS defensive_player_sk
FROM samples AS a
JOIN samples AS b
    ON a.game_id = b.game_id AND a.play_id = b.play_id AND a.event_ms // 1000 = b.event_ms // 1000
WHERE a.position = 'WR' AND b.position = 'CB' AND separation_yards IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY a.game_id, a.play_id, a.event_ms // 1000, a.player_id
    ORDER BY round(separation_yards, 6), b.player_id, separation_yards
) = 1
