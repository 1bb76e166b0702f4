-- uses: samples
SELECT game_id, play_id, player_id, event_ms, x_coord, y_coord,
    sqrt((x_coord - lag(x_coord) OVER track) ** 2 + (y_coord - lag(y_coord) OVER track) ** 2)
        / 1760 * 3600000 / (event_ms - lag(event_ms) OVER track) AS implied_mph,
    coalesce(round(implied_mph, 6) > 30, false) AS too_fast,
    NOT (x_coord BETWEEN 0 AND 120 AND y_coord BETWEEN 0 AND 53.3) AS off_field
FROM samples
WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL
WINDOW track AS (PARTITION BY game_id, play_id, player_id ORDER BY event_ms)
QUALIFY too_fast OR off_field
