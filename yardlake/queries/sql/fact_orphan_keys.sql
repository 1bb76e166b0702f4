-- uses: fact_separation, dim_game, dim_play, dim_player
SELECT role, missing_sk,
    count(*) AS fact_rows, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM (
    SELECT 'game' AS role, game_sk AS missing_sk, timestamp
    FROM fact_separation ANTI JOIN dim_game USING (game_sk)
    UNION ALL
    SELECT 'play', play_sk, timestamp FROM fact_separation ANTI JOIN dim_play USING (play_sk)
    UNION ALL
    SELECT 'receiver', offensive_player_sk, timestamp
    FROM fact_separation ANTI JOIN dim_player ON player_sk = offensive_player_sk
    UNION ALL
    SELECT 'defender', defensive_player_sk, timestamp
    FROM fact_separation ANTI JOIN dim_player ON player_sk = defensive_player_sk
)
GROUP BY ALL
