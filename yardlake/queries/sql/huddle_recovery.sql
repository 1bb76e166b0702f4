-- uses: samples
WITH endings AS (
    SELECT * FROM samples
    QUALIFY row_number() OVER (PARTITION BY game_id, play_id, player_id ORDER BY event_ms DESC) = 1
)
SELECT game_id, play.play_id, player_id,
    play.heart_rate_bpm AS play_end_bpm,
    huddle.heart_rate_bpm AS huddle_end_bpm,
    play.heart_rate_bpm::BIGINT - huddle.heart_rate_bpm AS drop_bpm,
    huddle.event_ms - play.event_ms AS rest_ms
FROM endings AS play JOIN endings AS huddle USING (game_id, player_id)
WHERE regexp_full_match(play.play_id, 'play_[1-9][0-9]{0,17}')
    AND huddle.play_id = 'huddle_pre_' || (try_cast(play.play_id[6:23] AS BIGINT) + 1)
    AND rest_ms > 0
