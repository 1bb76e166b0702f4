-- uses: samples
WITH counted AS (
    SELECT player_id, count(*) AS samples,
        count(*) FILTER (heart_rate_bpm NOT BETWEEN 30 AND 230) AS plausible_heart_rate,
        count(*) FILTER (event_ms < 100000000000) AS clock_in_milliseconds,
        count(*) FILTER (x_coord IS NULL OR y_coord IS NULL) AS has_coordinates,
        count(*) FILTER (NOT coalesce(regexp_full_match(position, '[A-Z]{1,3}'), false))
            AS well_formed_position
    FROM samples
    GROUP BY player_id
)
SELECT player_id, rule_name, samples, failed, failed / samples AS failed_share
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (player_id, samples)) INTO NAME rule_name VALUE failed)
WHERE failed > 0
