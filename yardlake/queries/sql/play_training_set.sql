-- uses: play_motion_features
WITH labelled AS (
    SELECT *, if(md5(game_id || '||' || play_id) < '4', 'test', 'train') AS split
    FROM play_motion_features
    JOIN (SELECT DISTINCT game_id, play_id, won FROM play_labels) USING (game_id, play_id)
)
SELECT game_id, play_id, unnest(if(split = 'train' AND classes = 1, [0, 1], [won])) AS label,
    split, mean_vel, max_vel, min_vel, mean_acc, max_acc, min_acc
FROM (SELECT *, count(DISTINCT won) OVER (PARTITION BY split) AS classes FROM labelled)
