-- uses: samples
SELECT player_id, game_id, (row_number() OVER earlier)::INTEGER AS game_no,
    mean_speed_mph, mean_heart_rate,
    avg(mean_speed_mph) OVER earlier AS baseline_speed_mph,
    avg(mean_heart_rate) OVER earlier AS baseline_heart_rate,
    mean_speed_mph / nullif(baseline_speed_mph, 0) AS speed_ratio
FROM (
    SELECT player_id, game_id, min(event_ms) AS first_ms,
        avg(speed_mph) AS mean_speed_mph, avg(heart_rate_bpm) AS mean_heart_rate
    FROM samples
    WHERE play_status = 'ACTIVO'
    GROUP BY ALL
)
WINDOW earlier AS (
    PARTITION BY player_id ORDER BY first_ms, game_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
)
