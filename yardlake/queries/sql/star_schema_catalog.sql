-- uses: dim_game, dim_player, gold_player_features, gold_play_trajectory, listed_facts
WITH games AS (
    SELECT game_id FROM silver_tracking
    UNION SELECT game_id FROM dim_game
    UNION SELECT game_id FROM dim_play
), reported AS (
    SELECT * FROM listed_facts
    WHERE offensive_player_sk IN (SELECT player_sk FROM dim_player)
        AND defensive_player_sk IN (SELECT player_sk FROM dim_player)
)
SELECT game_id,
    (SELECT season FROM dim_game WHERE game_id = games.game_id) AS season,
    (SELECT count(*) FROM silver_tracking WHERE [game_id] = [games.game_id]) AS samples,
    (SELECT count(*) FROM gold_player_features WHERE [game_id] = [games.game_id]) AS feature_rows,
    (SELECT count(*) FROM gold_play_trajectory WHERE [game_id] = [games.game_id]) AS trajectory_rows,
    (SELECT count(*) FROM fact_separation WHERE game_id = games.game_id) AS facts,
    (SELECT count(*) FROM dim_play WHERE game_id = games.game_id) AS listed_plays,
    (SELECT count(*) FROM reported WHERE game_id = games.game_id) AS reported_facts,
    (SELECT avg(separation_yards) FROM reported WHERE game_id = games.game_id) AS mean_separation
FROM games
