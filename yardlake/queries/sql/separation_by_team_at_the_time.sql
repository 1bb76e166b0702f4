-- uses: listed_facts, dim_player_history
SELECT back_then.team, count(DISTINCT offensive_player_sk) AS receivers,
    count(DISTINCT play_sk) AS plays, count(*) AS fact_rows,
    avg(separation_yards) AS mean_separation,
    count(*) FILTER (today.team IS DISTINCT FROM back_then.team) AS rows_of_former_players
FROM listed_facts
JOIN dim_player_history AS back_then
    ON back_then.player_sk = offensive_player_sk
    AND coalesce(epoch_us(back_then.valid_from) <= epoch_us(timestamp), true)
    AND coalesce(epoch_us(timestamp) < epoch_us(back_then.valid_to), true)
JOIN dim_player_history AS today ON today.player_sk = offensive_player_sk AND today.is_current
GROUP BY back_then.team
