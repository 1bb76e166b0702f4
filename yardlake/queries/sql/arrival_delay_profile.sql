SELECT game_id, count(*) AS messages,
    list(delay ORDER BY delay)[ceil(0.50 * count(*))::BIGINT] AS p50_ms,
    list(delay ORDER BY delay)[ceil(0.95 * count(*))::BIGINT] AS p95_ms,
    list(delay ORDER BY delay)[ceil(0.99 * count(*))::BIGINT] AS p99_ms,
    max(delay) AS max_ms,
    count(*) FILTER (delay > 10000) AS over_10_seconds,
    count(*) FILTER (delay > 600000) AS over_10_minutes
FROM (
    SELECT DISTINCT *, epoch_us(kafka_timestamp) // 1000 - timestamp AS delay FROM tracking_bronze
)
WHERE game_id IS NOT NULL AND delay IS NOT NULL
GROUP BY game_id
