-- uses: decoded_routes
SELECT game_id, play_id,
    count(*) FILTER (by_topic IS NOT NULL AND by_files IS NOT NULL) AS in_both,
    count(*) FILTER (by_files IS NULL) AS topic_only,
    count(*) FILTER (by_topic IS NULL) AS files_only,
    count(*) FILTER (NOT list_has_any(by_topic, by_files)) AS differing
FROM (
    SELECT game_id, play_id, player_id, timestamp,
        list(concat(speed_mph + 0, '/', heart_rate_bpm)) FILTER (route = 'topic') AS by_topic,
        list(concat(speed_mph + 0, '/', heart_rate_bpm)) FILTER (route = 'files') AS by_files
    FROM decoded_routes
    GROUP BY ALL
)
WHERE game_id IS NOT NULL AND play_id IS NOT NULL
    AND player_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
