SELECT md5(player_sk) AS player_sk, full_name,
    nullif(team, '') AS team,
    nullif(position, '') AS position,
    try_cast(regexp_extract(height_in, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS height_in,
    try_cast(regexp_extract(weight_lbs, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS weight_lbs,
    nullif(college, '') AS college,
    nullif(draft_year, '') AS draft_year,
    update_id, changed_at
FROM player_updates
WHERE player_updates.player_sk != '' AND full_name != ''
