-- uses: active_separations
SELECT game_id, play_id, receiver_id,
    count(*) AS ticks,
    first(distance_yards ORDER BY event_ms) AS start_separation,
    last(distance_yards ORDER BY event_ms) AS end_separation,
    avg(distance_yards) AS mean_separation,
    max(distance_yards) AS max_separation,
    first(event_ms ORDER BY round(distance_yards, 6) DESC, event_ms) - min(event_ms) AS ms_to_max
FROM active_separations
GROUP BY ALL
