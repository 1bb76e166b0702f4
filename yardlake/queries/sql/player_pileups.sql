-- uses: samples
WITH RECURSIVE touches AS (
    SELECT game_id, play_id, event_ms, a.player_id, b.player_id AS other
    FROM samples AS a JOIN samples AS b USING (game_id, play_id, event_ms, play_status)
    WHERE play_status = 'ACTIVO'
        AND round(sqrt((a.x_coord - b.x_coord) ** 2 + (a.y_coord - b.y_coord) ** 2), 6) <= 1.5
), chains AS (
    SELECT * FROM touches
    UNION
    SELECT game_id, play_id, event_ms, chains.player_id, touches.other
    FROM chains JOIN touches USING (game_id, play_id, event_ms)
    WHERE touches.player_id = chains.other
), members AS (
    SELECT game_id, play_id, event_ms, player_id, min(other) AS first_player_id
    FROM chains
    GROUP BY ALL
)
SELECT game_id, play_id, event_ms, first_player_id,
    count(*) AS players, count(DISTINCT team) AS teams,
    avg(x_coord) AS center_x, avg(y_coord) AS center_y
FROM members JOIN samples USING (game_id, play_id, event_ms, player_id)
GROUP BY ALL
HAVING count(*) >= 3
