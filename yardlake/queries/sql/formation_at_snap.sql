-- uses: samples
SELECT game_id, play_id, team, event_ms AS snap_ms,
    count(*) AS players,
    avg(x_coord) AS center_x,
    avg(y_coord) AS center_y,
    max(x_coord) - min(x_coord) AS depth_yards,
    max(y_coord) - min(y_coord) AS width_yards,
    coalesce(string_agg(position, ',' ORDER BY position), '') AS personnel
FROM (
    SELECT * FROM samples
    WHERE play_status = 'ACTIVO' AND team IS NOT NULL AND x_coord + y_coord IS NOT NULL
    QUALIFY event_ms = min(event_ms) OVER (PARTITION BY game_id, play_id)
)
GROUP BY ALL
