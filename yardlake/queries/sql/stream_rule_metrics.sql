-- uses: bronze_topic_ingest
SELECT date_trunc('minute', make_timestamp(epoch_us(kafka_timestamp))) AS minute_start,
    count(*) AS messages,
    count(*) FILTER (
        coalesce(game_id, play_id, play_status, player_id, player_name, position, team) IS NULL
        AND coalesce(
            x_coord, y_coord, speed_mph, acceleration_m_s2, heart_rate_bpm, stamina_pct, timestamp
        ) IS NULL
    ) AS undecoded,
    count(*) FILTER ((speed_mph BETWEEN 0 AND 30) IS NOT TRUE) AS speed_failures,
    count(*) FILTER (heart_rate_bpm IS NULL) AS heart_rate_failures,
    count(*) FILTER (speed_mph BETWEEN 0 AND 30 AND heart_rate_bpm IS NOT NULL) AS passed
FROM bronze_topic_ingest
GROUP BY ALL
