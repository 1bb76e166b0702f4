-- uses: samples
SELECT game_id, player_id,
    count(*) AS samples,
    first(stamina_pct ORDER BY event_ms, play_id) AS first_stamina,
    last(stamina_pct ORDER BY event_ms, play_id) AS last_stamina,
    if(max(elapsed) > 0, regr_slope(stamina_pct, elapsed / 60000), NULL) AS slope_per_minute
FROM (
    SELECT *, event_ms - min(event_ms) OVER (PARTITION BY game_id, player_id) AS elapsed
    FROM samples
    WHERE stamina_pct IS NOT NULL
)
GROUP BY ALL
