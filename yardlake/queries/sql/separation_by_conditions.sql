-- uses: listed_facts, dim_game
SELECT turf_type, weather_conditions,
    count(DISTINCT game_sk) AS games,
    count(DISTINCT play_sk) AS plays,
    count(*) AS fact_rows,
    avg(separation_yards) AS mean_separation,
    stddev_samp(separation_yards) AS stddev_separation
FROM listed_facts JOIN dim_game USING (game_sk)
GROUP BY ALL
