-- uses: samples
WITH marked AS (
    SELECT *, speed_mph >= 15 AS counts,
        lag(speed_mph >= 15) OVER track
            AND event_ms - lag(event_ms) OVER track <= 500 AS follows_on
    FROM samples
    WINDOW track AS (PARTITION BY game_id, play_id, player_id ORDER BY event_ms)
), runs AS (
    SELECT *, count(*) FILTER (follows_on IS NOT TRUE)
        OVER (PARTITION BY game_id, play_id, player_id ORDER BY event_ms) AS run
    FROM marked
    WHERE counts
)
SELECT game_id, play_id, player_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms,
    count(*) AS samples, max(speed_mph) AS top_mph, avg(speed_mph) AS mean_mph
FROM runs
GROUP BY game_id, play_id, player_id, run
HAVING count(*) >= 3
