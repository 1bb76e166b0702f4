-- uses: silver_tracking
SELECT * FROM silver_tracking
WHERE game_id IS NOT NULL AND play_id IS NOT NULL
    AND player_id IS NOT NULL AND event_ms IS NOT NULL
