-- uses: fact_separation, prompt_facts
SELECT merged.*,
    CASE
        WHEN prompt.game_id IS NULL THEN 'inserted'
        WHEN prompt.defensive_player_sk != merged.defensive_player_sk
            OR round(prompt.separation_yards, 6) != round(merged.separation_yards, 6) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM fact_separation AS merged
LEFT JOIN prompt_facts AS prompt USING (game_id, play_id, timestamp, offensive_player_sk)
