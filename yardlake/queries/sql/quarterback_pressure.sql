-- uses: samples
SELECT game_id, play_id, player_id,
    count(*) AS ticks,
    min(clearance) AS min_clearance,
    count(*) FILTER (round(clearance, 6) <= 2) AS pressured_ticks,
    min(event_ms) FILTER (round(clearance, 6) <= 2) - min(event_ms) AS ms_to_pressure
FROM (
    SELECT game_id, play_id, a.player_id, event_ms,
        min(sqrt((a.x_coord - b.x_coord) ** 2 + (a.y_coord - b.y_coord) ** 2)) AS clearance
    FROM samples AS a JOIN samples AS b USING (game_id, play_id, event_ms, play_status)
    WHERE play_status = 'ACTIVO' AND a.position = 'QB' AND a.team != b.team
    GROUP BY ALL
)
WHERE clearance IS NOT NULL
GROUP BY ALL
