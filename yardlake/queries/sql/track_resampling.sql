-- uses: samples
WITH steps AS (
    SELECT *, lead(struct_pack(event_ms, x_coord, y_coord, speed_mph))
        OVER (PARTITION BY game_id, play_id, player_id ORDER BY event_ms) AS later
    FROM samples
    WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL
), bridged AS (
    SELECT *, (grid_ms - event_ms) / (later.event_ms - event_ms) AS share
    FROM (
        SELECT *, unnest(range(event_ms // 200 * 200 + 200, later.event_ms, 200)) AS grid_ms
        FROM steps
        WHERE later.event_ms - event_ms <= 1000
    )
)
SELECT game_id, play_id, player_id, event_ms AS grid_ms, x_coord, y_coord, speed_mph,
    false AS interpolated
FROM steps
WHERE event_ms // 200 * 200 = event_ms
UNION ALL
SELECT game_id, play_id, player_id, grid_ms,
    x_coord + (later.x_coord - x_coord) * share,
    y_coord + (later.y_coord - y_coord) * share,
    speed_mph + (later.speed_mph - speed_mph) * share,
    true
FROM bridged
