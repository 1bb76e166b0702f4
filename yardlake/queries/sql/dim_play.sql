-- uses: typed_plays
SELECT md5(game_id || '||' || play_id) AS play_sk, *
FROM typed_plays
WHERE game_id IS NOT NULL AND play_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY play_sk
    ORDER BY play_id, game_id, quarter, down, distance_to_first, expected_coverage, play_result
) = 1
