-- uses: dim_game, dim_play, dim_player, gold_player_features, gold_play_trajectory, fact_separation
SELECT 'bronze_dim_game' AS table_name, 'bronze' AS layer, count(*) AS row_count FROM game_csv
UNION ALL SELECT 'bronze_dim_play', 'bronze', count(*) FROM play_csv
UNION ALL SELECT 'bronze_dim_player', 'bronze', count(*) FROM player_csv
UNION ALL SELECT 'silver_dim_game', 'silver', count(*) FROM dim_game
UNION ALL SELECT 'silver_dim_play', 'silver', count(*) FROM dim_play
UNION ALL SELECT 'silver_dim_player', 'silver', count(*) FROM dim_player
UNION ALL SELECT 'silver_player_tracking', 'silver', count(*) FROM silver_tracking
UNION ALL SELECT 'gold_dim_game', 'gold', count(*) FROM dim_game
UNION ALL SELECT 'gold_dim_play', 'gold', count(*) FROM dim_play
UNION ALL SELECT 'gold_dim_player', 'gold', count(*) FROM dim_player
UNION ALL SELECT 'gold_player_realtime_features', 'gold', count(*) FROM gold_player_features
UNION ALL SELECT 'gold_play_trajectory', 'gold', count(*) FROM gold_play_trajectory
UNION ALL SELECT 'platinum_fact_separation', 'gold', count(*) FROM fact_separation
