-- uses: samples
SELECT game_id, player_id, window_start_ms,
    count(*) AS samples,
    avg(speed_mph) AS mean_speed_mph,
    max(speed_mph) AS max_speed_mph,
    max(heart_rate_bpm) AS peak_heart_rate
FROM (SELECT *, event_ms // 5000 * 5000 - unnest([0, 5000]) AS window_start_ms FROM samples)
GROUP BY ALL
