-- uses: receiver_corner_pairs, samples
SELECT pairs.*
FROM receiver_corner_pairs AS pairs
JOIN (SELECT *, player_id AS receiver_id FROM samples)
    USING (game_id, play_id, event_ms, receiver_id)
WHERE closeness = 1 AND distance_yards IS NOT NULL AND play_status = 'ACTIVO'
