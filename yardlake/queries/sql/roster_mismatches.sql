-- uses: samples, dim_player
SELECT player_id, attribute, telemetry_value, dimension_value,
    count(*) AS samples, count(DISTINCT game_id) AS games
FROM (
    SELECT player_id, game_id,
        unnest(['name', 'team', 'position']) AS attribute,
        unnest([player_name, samples.team, samples.position]) AS telemetry_value,
        unnest([full_name, dim_player.team, dim_player.position]) AS dimension_value
    FROM samples JOIN dim_player ON player_sk = md5(player_id)
)
WHERE telemetry_value IS NOT NULL AND telemetry_value IS DISTINCT FROM dimension_value
GROUP BY ALL
