-- uses: decoded_routes
SELECT "partition", "offset", kafka_timestamp,
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN game_id IS NULL OR play_id IS NULL OR player_id IS NULL OR decoded.timestamp IS NULL
            THEN 'missing_key'
    END AS reason,
    coalesce(octet_length(value), 0)::INTEGER AS value_bytes
FROM decoded_routes AS decoded
JOIN telemetry_topic USING ("partition", "offset")
WHERE reason IS NOT NULL
