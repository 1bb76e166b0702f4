-- uses: typed_games
SELECT md5(game_id) AS game_sk, *
FROM typed_games
WHERE game_id IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id
    ORDER BY season, week, home_team, away_team, stadium, turf_type, weather_conditions,
        temperature_f
) = 1
