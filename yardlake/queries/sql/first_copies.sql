SELECT * FROM tracking_bronze
QUALIFY row_number() OVER (
    PARTITION BY game_id, play_id, player_id, timestamp ORDER BY "partition", "offset"
) = 1
