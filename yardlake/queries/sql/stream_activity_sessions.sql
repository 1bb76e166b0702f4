-- uses: samples
WITH gaps AS (
    SELECT *,
        event_ms - lag(event_ms) OVER (PARTITION BY game_id, player_id ORDER BY event_ms) AS gap
    FROM samples
), sessions AS (
    SELECT *, count(*) FILTER (gap > 5000)
        OVER (PARTITION BY game_id, player_id ORDER BY event_ms) AS session_no
    FROM gaps
)
SELECT game_id, player_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms,
    count(*) AS samples,
    count(*) FILTER (play_status = 'ACTIVO') AS active_samples,
    max(speed_mph) AS max_speed_mph
FROM sessions
GROUP BY game_id, player_id, session_no
