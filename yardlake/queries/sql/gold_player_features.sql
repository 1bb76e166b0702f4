-- uses: silver_tracking
SELECT player_id, game_id,
    ((200 * sum((speed_mph * 1e9)::HUGEINT) + count(*) * 1000000000) // (count(*) * 2000000000))
        / 100 AS avg_speed_mph,
    max(speed_mph) AS max_speed_today,
    round(avg(heart_rate_bpm)) AS avg_heart_rate,
    max(heart_rate_bpm) AS peak_heart_rate,
    coalesce(
        list(acceleration_m_s2 ORDER BY event_ms NULLS FIRST, play_id NULLS FIRST)
            FILTER (acceleration_m_s2 IS NOT NULL),
        []
    ) AS acceleration_history_array
FROM silver_tracking
GROUP BY player_id, game_id
