-- uses: silver_landed_tracking
WITH numbers AS (
    SELECT *, list_transform(
        doc ->> ['x_coord', 'y_coord', 'speed_mph', 'acceleration_m_s2', 'stamina_pct'],
        lambda given: try_cast(
            regexp_extract(given, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AS DOUBLE)
    ) AS fractions, list_transform(
        doc ->> ['heart_rate_bpm', 'timestamp'],
        lambda given: try_cast(regexp_extract(given, '^-?(0|[1-9][0-9]*)$') AS BIGINT)
    ) AS integers, [if(isfinite(value), value, NULL) FOR value IN fractions] AS finite
    FROM decoded_routes
    WHERE route = 'files'
), repaired AS (
    SELECT game_id, play_id, play_status, player_id, player_name, position, team,
        finite[1] AS x_coord, finite[2] AS y_coord, finite[3] AS speed_mph,
        finite[4] AS acceleration_m_s2, try_cast(integers[1] AS INTEGER) AS heart_rate_bpm,
        finite[5] AS stamina_pct, make_timestamp(integers[2] // 1000 * 1000000) AS timestamp,
        integers[2] AS event_ms, source_file
    FROM numbers
), kept AS (
    SELECT * REPLACE (
        round(acceleration_m_s2::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS acceleration_m_s2)
    FROM repaired
    QUALIFY row_number() OVER (
        PARTITION BY game_id, play_id, player_id, event_ms
        ORDER BY source_file, play_status, player_name, position, team,
            x_coord, y_coord, speed_mph, repaired.acceleration_m_s2, heart_rate_bpm, stamina_pct
    ) = 1 AND speed_mph BETWEEN 0 AND 30 AND heart_rate_bpm IS NOT NULL
)
SELECT kept.*,
    CASE WHEN old.source_file IS NULL THEN 'recovered' WHEN kept = old THEN 'unchanged'
        ELSE 'changed' END AS outcome
FROM kept LEFT JOIN silver_landed_tracking AS old
    ON (kept.game_id, kept.play_id, kept.player_id, kept.event_ms)
        IS NOT DISTINCT FROM (old.game_id, old.play_id, old.player_id, old.event_ms)
