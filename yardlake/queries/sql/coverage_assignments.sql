-- uses: active_separations
SELECT game_id, play_id, receiver_id,
    count(*) AS ticks,
    count(DISTINCT defender_id) AS defenders,
    first(defender_id ORDER BY covered DESC, defender_id) AS primary_defender_id,
    max(covered) AS primary_ticks,
    count(*) FILTER (defender_id != previous) AS handoffs
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY game_id, play_id, receiver_id, defender_id) AS covered,
        lag(defender_id) OVER (PARTITION BY game_id, play_id, receiver_id ORDER BY event_ms)
            AS previous
    FROM active_separations
)
GROUP BY ALL
