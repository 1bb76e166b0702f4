-- uses: samples, dim_player
SELECT dim_player.position,
    row_number() OVER (
        PARTITION BY dim_player.position ORDER BY speed_mph DESC, event_ms, player_id
    )::INTEGER AS place,
    player_id, full_name, speed_mph AS top_mph, game_id, play_id, event_ms
FROM (
    SELECT * FROM samples
    WHERE play_status = 'ACTIVO'
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY speed_mph DESC, event_ms, game_id, play_id
    ) = 1
)
JOIN dim_player ON player_sk = md5(player_id)
WHERE dim_player.position IS NOT NULL
QUALIFY place <= 5
