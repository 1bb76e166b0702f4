-- uses: dim_player, valid_updates
WITH states AS (
    SELECT player_sk, changed_at,
        struct_pack(full_name, team, position, height_in, weight_lbs, college, draft_year) AS state
    FROM (SELECT * FROM dim_player UNION ALL BY NAME SELECT * FROM valid_updates)
    QUALIFY row_number() OVER (PARTITION BY player_sk, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY player_sk ORDER BY changed_at NULLS FIRST)
)
SELECT player_sk, state.*,
    (row_number() OVER career)::INTEGER AS version,
    changed_at AS valid_from,
    lead(changed_at) OVER career AS valid_to,
    lead(changed_at) OVER career IS NULL AS is_current
FROM changes
WINDOW career AS (PARTITION BY player_sk ORDER BY changed_at NULLS FIRST)
