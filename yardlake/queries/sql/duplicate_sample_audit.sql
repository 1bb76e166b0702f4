SELECT game_id,
    sum(stored)::BIGINT AS row_count,
    sum(sent)::BIGINT AS messages,
    count(*) AS sample_keys,
    count(*) FILTER (sent > 1) AS resent_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys,
    count(*) FILTER (NOT verdicts[1] AND list_contains(verdicts, true)) AS lost_keys
FROM (
    SELECT game_id, play_id, player_id, timestamp,
        count(*) AS stored,
        count(DISTINCT ("partition", "offset")) AS sent,
        count(DISTINCT (
            play_status, player_name, position, team,
            x_coord, y_coord, speed_mph, acceleration_m_s2, heart_rate_bpm, stamina_pct
        )) AS variants,
        list(
            (speed_mph BETWEEN 0 AND 30 AND heart_rate_bpm IS NOT NULL) IS TRUE
            ORDER BY "partition", "offset"
        ) AS verdicts
    FROM tracking_bronze
    GROUP BY ALL
)
WHERE game_id IS NOT NULL AND play_id IS NOT NULL
    AND player_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY game_id
