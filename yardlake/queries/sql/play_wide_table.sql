-- uses: samples, fact_separation, dim_game, dim_play
SELECT play_sk, game_id, play_id, down, distance_to_first, expected_coverage, play_result,
    turf_type, temperature_f,
    coalesce(motion.samples, 0) AS samples,
    coalesce(motion.players, 0) AS players_tracked,
    mean_vel, max_vel, mean_separation, max_separation
FROM dim_play
LEFT JOIN dim_game USING (game_id)
LEFT JOIN (
    SELECT game_id, play_id, count(*) AS samples, count(DISTINCT player_id) AS players,
        avg(speed_mph) AS mean_vel, max(speed_mph) AS max_vel
    FROM samples
    GROUP BY ALL
) AS motion USING (game_id, play_id)
LEFT JOIN (
    SELECT game_id, play_id,
        avg(separation_yards) AS mean_separation, max(separation_yards) AS max_separation
    FROM fact_separation
    GROUP BY ALL
) USING (game_id, play_id)
