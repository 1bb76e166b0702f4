-- uses: two_route_silver, dim_player, dim_play
WITH facts AS (
    SELECT md5(game_id || '||' || play_id) AS play_sk,
        md5(a.player_id) AS receiver_sk,
        md5(b.player_id) AS corner_sk,
        sqrt((a.x_coord - b.x_coord) ** 2 + (a.y_coord - b.y_coord) ** 2) AS yards
    FROM two_route_silver AS a JOIN two_route_silver AS b USING (game_id, play_id, timestamp)
    WHERE a.position = 'WR' AND b.position = 'CB' AND yards IS NOT NULL AND corner_sk IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY game_id, play_id, timestamp, a.player_id
        ORDER BY round(yards, 6), b.player_id, yards
    ) = 1
)
SELECT receiver.full_name AS receptor_ofensivo, receiver.team AS equipo,
    corner.full_name AS esquinero_defensor,
    round(avg(yards), 2) AS promedio_separacion_yardas,
    count(DISTINCT play_sk) AS total_jugadas_analizadas,
    count(*) AS facts,
    avg(yards) AS mean_separation,
    row_number() OVER (
        ORDER BY round(avg(yards), 2) DESC, receiver.full_name, receiver.team, corner.full_name
    ) <= 10 AS in_top10
FROM facts, dim_player AS receiver, dim_player AS corner
WHERE receiver.player_sk = receiver_sk AND corner.player_sk = corner_sk
    AND play_sk IN (SELECT play_sk FROM dim_play)
GROUP BY 1, 2, 3
