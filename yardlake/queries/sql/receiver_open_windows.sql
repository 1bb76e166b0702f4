-- uses: active_separations
WITH marked AS (
    SELECT *, round(distance_yards, 6) >= 3 AS counts,
        lag(round(distance_yards, 6) >= 3) OVER track
            AND event_ms - lag(event_ms) OVER track <= 500 AS follows_on
    FROM active_separations
    WINDOW track AS (PARTITION BY game_id, play_id, receiver_id ORDER BY event_ms)
), runs AS (
    SELECT *, count(*) FILTER (follows_on IS NOT TRUE)
        OVER (PARTITION BY game_id, play_id, receiver_id ORDER BY event_ms) AS run
    FROM marked
    WHERE counts
)
SELECT game_id, play_id, receiver_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms,
    count(*) AS ticks, max(distance_yards) AS max_separation
FROM runs
GROUP BY game_id, play_id, receiver_id, run
HAVING count(*) >= 3
