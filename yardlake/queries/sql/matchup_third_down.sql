-- uses: fact_separation, dim_player, dim_play
WITH named AS (
    SELECT receiver.full_name AS receiver, receiver.team, corner.full_name AS corner,
        play_sk, separation_yards
    FROM fact_separation, dim_player AS receiver, dim_player AS corner
    WHERE receiver.player_sk = offensive_player_sk AND corner.player_sk = defensive_player_sk
        AND play_sk IN (SELECT play_sk FROM dim_play WHERE down = 3)
)
SELECT receiver AS receptor_ofensivo, team AS equipo, corner AS esquinero_defensor,
    round(avg(separation_yards), 2) AS promedio_separacion_yardas,
    count(DISTINCT play_sk) AS total_jugadas_analizadas
FROM named
GROUP BY ALL
HAVING count(DISTINCT play_sk) >= 3
ORDER BY 4 DESC, 1, 2, 3
LIMIT 10
