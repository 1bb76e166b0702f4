-- uses: first_copies
SELECT "partition", "offset", game_id, play_id, player_id, timestamp AS event_ms,
    speed_mph, heart_rate_bpm,
    concat_ws(
        ',',
        if(speed_mph BETWEEN 0 AND 30, NULL, 'velocidad_valida'),
        if(heart_rate_bpm IS NULL, 'ritmo_cardiaco_valido', NULL)
    ) AS failed_rules
FROM first_copies
WHERE failed_rules != ''
