-- uses: samples
SELECT game_id, player_id,
    count(*) FILTER (held >= 4) AS windows,
    max(mean_mph) FILTER (held >= 4) AS sustained_mph,
    max(speed_mph) AS top_mph
FROM (
    SELECT *, count(*) OVER recent AS held, avg(speed_mph) OVER recent AS mean_mph
    FROM samples
    WINDOW recent AS (
        PARTITION BY game_id, play_id, player_id ORDER BY event_ms RANGE 999 PRECEDING
    )
)
GROUP BY ALL
