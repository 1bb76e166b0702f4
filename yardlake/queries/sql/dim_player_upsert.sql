-- uses: dim_player, valid_updates
SELECT *
FROM (SELECT * FROM dim_player UNION ALL BY NAME SELECT * FROM valid_updates)
QUALIFY row_number() OVER (PARTITION BY player_sk ORDER BY changed_at DESC, update_id DESC) = 1
