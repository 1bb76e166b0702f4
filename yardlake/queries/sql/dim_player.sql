-- uses: typed_players
SELECT * REPLACE (md5(player_sk) AS player_sk)
FROM typed_players
WHERE player_sk IS NOT NULL AND full_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_sk
    ORDER BY full_name, team, position, height_in, weight_lbs, college, draft_year
) = 1
