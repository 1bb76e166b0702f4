-- uses: bronze_topic_ingest
WITH messages AS (
    SELECT * FROM tracking_bronze
    UNION ALL BY NAME
    SELECT * FROM bronze_topic_ingest ANTI JOIN tracking_bronze USING ("partition", "offset")
), valid AS (
    SELECT *, timestamp // 1000 AS whole_second FROM messages
    QUALIFY row_number() OVER (
        PARTITION BY game_id, play_id, player_id, timestamp ORDER BY "partition", "offset"
    ) = 1 AND speed_mph BETWEEN 0 AND 30 AND heart_rate_bpm IS NOT NULL AND player_id IS NOT NULL
)
SELECT game_id, play_id, make_timestamp(whole_second * 1000000) AS timestamp,
    sqrt((a.x_coord - b.x_coord) ** 2 + (a.y_coord - b.y_coord) ** 2) AS separation_yards,
    md5(game_id) AS game_sk,
    md5(game_id || '||' || play_id) AS play_sk,
    md5(a.player_id) AS offensive_player_sk,
    md5(b.player_id) AS defensive_player_sk
FROM valid AS a JOIN valid AS b USING (game_id, play_id, whole_second)
WHERE a.position = 'WR' AND b.position = 'CB' AND separation_yards IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id, play_id, whole_second, a.player_id
    ORDER BY round(separation_yards, 6), b.player_id, separation_yards
) = 1
