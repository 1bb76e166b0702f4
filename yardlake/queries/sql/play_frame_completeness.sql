-- uses: samples
WITH rosters AS (
    SELECT game_id, play_id, count(*) AS samples, count(DISTINCT player_id) AS players
    FROM samples
    GROUP BY ALL
), frames AS (
    SELECT game_id, play_id, event_ms,
        count(x_coord + y_coord) AS located,
        count(x_coord + y_coord) FILTER (position = 'WR') AS receivers,
        count(x_coord + y_coord) FILTER (position = 'CB') AS corners
    FROM samples
    GROUP BY ALL
)
SELECT game_id, play_id, samples, players,
    count(*) AS ticks,
    count(*) FILTER (located = players) AS full_ticks,
    count(*) FILTER (receivers > 0 AND corners = 0) AS uncovered_ticks,
    samples / (players * count(*)) AS completeness
FROM rosters JOIN frames USING (game_id, play_id)
GROUP BY game_id, play_id, samples, players
