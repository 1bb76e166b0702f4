-- uses: listed_facts, dim_player
SELECT receiver.height_in - corner.height_in AS height_gap_in,
    count(DISTINCT (offensive_player_sk, defensive_player_sk)) AS matchups,
    count(DISTINCT play_sk) AS plays,
    count(*) AS fact_rows,
    avg(separation_yards) AS mean_separation
FROM listed_facts
JOIN dim_player AS receiver ON receiver.player_sk = offensive_player_sk
JOIN dim_player AS corner ON corner.player_sk = defensive_player_sk
WHERE receiver.height_in BETWEEN 60 AND 90 AND corner.height_in BETWEEN 60 AND 90
GROUP BY ALL
