SELECT * REPLACE (
    try_cast(regexp_extract(down, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS down,
    try_cast(regexp_extract(distance_to_first, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
        AS distance_to_first
)
FROM (SELECT nullif(COLUMNS(*), '') FROM play_csv)
