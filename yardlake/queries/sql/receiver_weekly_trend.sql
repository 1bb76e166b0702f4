-- uses: listed_facts, dim_game, dim_player
SELECT player_sk, full_name, season, week,
    count(DISTINCT play_sk) AS plays,
    avg(separation_yards) AS mean_separation,
    lag(avg(separation_yards)) OVER weeks AS previous_mean,
    sum(sum(separation_yards)) OVER weeks / sum(count(*)) OVER weeks AS season_to_date_mean
FROM listed_facts
JOIN dim_game USING (game_sk)
JOIN dim_player ON player_sk = offensive_player_sk
WHERE season IS NOT NULL AND week IS NOT NULL
GROUP BY player_sk, full_name, season, week
WINDOW weeks AS (PARTITION BY player_sk, season ORDER BY week)
