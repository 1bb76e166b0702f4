SELECT *, timestamp AS event_ms
FROM tracking_bronze
WHERE epoch_us(kafka_timestamp) <= (timestamp + 1000) * 1000 AND player_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id, play_id, player_id, timestamp ORDER BY "partition", "offset"
) = 1 AND speed_mph BETWEEN 0 AND 30 AND heart_rate_bpm IS NOT NULL
