SELECT * REPLACE (
    try_cast(regexp_extract(season, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS season,
    try_cast(regexp_extract(week, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS week,
    try_cast(regexp_extract(temperature_f, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS temperature_f
)
FROM (SELECT nullif(COLUMNS(*), '') FROM game_csv)
