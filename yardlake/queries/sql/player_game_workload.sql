-- uses: samples
SELECT game_id, player_id,
    count(DISTINCT play_id) FILTER (play_status = 'ACTIVO') AS active_plays,
    sum(speed_mph * 1760 * lasts / 3600000) AS distance_yards,
    sum(if(speed_mph < 5, lasts, 0))::BIGINT AS walk_ms,
    sum(if(speed_mph >= 5 AND speed_mph < 15, lasts, 0))::BIGINT AS run_ms,
    sum(if(speed_mph >= 15, lasts, 0))::BIGINT AS sprint_ms
FROM (
    SELECT *, lead(event_ms) OVER track - event_ms AS gap, if(gap <= 500, gap, 0) AS lasts
    FROM samples
    WINDOW track AS (PARTITION BY game_id, play_id, player_id ORDER BY event_ms)
)
GROUP BY ALL
