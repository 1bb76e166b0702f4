SELECT * REPLACE (
    try_cast(regexp_extract(height_in, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS height_in,
    try_cast(regexp_extract(weight_lbs, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS weight_lbs
)
FROM (SELECT nullif(COLUMNS(*), '') FROM player_csv)
