-- uses: first_copies
SELECT game_id, rule_name,
    count(*) FILTER (holds) AS passed,
    count(*) FILTER (holds IS NOT TRUE) AS failed,
    failed / count(*) AS failed_share
FROM (
    SELECT game_id, 'velocidad_valida' AS rule_name, speed_mph BETWEEN 0 AND 30 AS holds
    FROM first_copies
    UNION ALL
    SELECT game_id, 'ritmo_cardiaco_valido', heart_rate_bpm IS NOT NULL FROM first_copies
)
GROUP BY game_id, rule_name
