-- uses: bronze_topic_ingest
SELECT *, timestamp AS event_ms
FROM bronze_topic_ingest
WHERE game_id IS NOT NULL AND play_id IS NOT NULL
    AND player_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id, play_id, player_id, timestamp ORDER BY "partition", "offset"
) = 1 AND speed_mph BETWEEN 0 AND 30 AND heart_rate_bpm IS NOT NULL
