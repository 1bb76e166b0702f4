-- uses: live_samples, dim_player
WITH marked AS (
    SELECT *, heart_rate_bpm >= 180 AS counts,
        lag(heart_rate_bpm >= 180) OVER track
            AND event_ms - lag(event_ms) OVER track <= 500 AS follows_on
    FROM live_samples
    WINDOW track AS (PARTITION BY game_id, play_id, player_id ORDER BY event_ms)
), runs AS (
    SELECT *, count(*) FILTER (follows_on IS NOT TRUE)
        OVER (PARTITION BY game_id, play_id, player_id ORDER BY event_ms) AS run
    FROM marked
    WHERE counts
)
SELECT game_id, play_id, player_id, min(full_name) AS full_name,
    min(event_ms) AS start_ms, max(event_ms) AS end_ms,
    count(*) AS samples, max(heart_rate_bpm) AS peak_bpm
FROM runs LEFT JOIN dim_player ON player_sk = md5(player_id)
GROUP BY game_id, play_id, player_id, run
HAVING count(*) >= 3
