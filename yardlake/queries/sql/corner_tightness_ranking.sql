-- uses: listed_facts, dim_player
SELECT *,
    (rank() OVER (ORDER BY mean_separation))::INTEGER AS league_rank,
    (rank() OVER (PARTITION BY team ORDER BY mean_separation))::INTEGER AS team_rank
FROM (
    SELECT player_sk, full_name, team,
        count(DISTINCT play_sk) AS plays,
        count(DISTINCT offensive_player_sk) AS receivers,
        round(avg(separation_yards), 2) AS mean_separation
    FROM listed_facts JOIN dim_player ON player_sk = defensive_player_sk
    GROUP BY ALL
)
WHERE plays >= 3
