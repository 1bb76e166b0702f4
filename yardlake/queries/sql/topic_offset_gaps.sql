SELECT source_table, "partition",
    lag("offset") OVER (PARTITION BY source_table, "partition" ORDER BY "offset") + 1
        AS first_missing,
    "offset" - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing
FROM (
    SELECT 'telemetry_topic' AS source_table, "partition", "offset" FROM telemetry_topic
    UNION
    SELECT 'tracking_bronze', "partition", "offset" FROM tracking_bronze
)
QUALIFY missing > 0
