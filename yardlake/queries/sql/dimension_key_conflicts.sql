WITH catalog_rows AS (
    SELECT 'game_csv' AS source_table, game_id AS natural_key, to_json(entry) AS cells
    FROM (SELECT nullif(COLUMNS(*), '') FROM game_csv) AS entry
    UNION ALL
    SELECT 'play_csv', game_id || '||' || play_id, to_json(entry)
    FROM (SELECT nullif(COLUMNS(*), '') FROM play_csv) AS entry
    UNION ALL
    SELECT 'player_csv', player_sk, to_json(entry)
    FROM (SELECT nullif(COLUMNS(*), '') FROM player_csv) AS entry
), repeated AS (
    SELECT source_table, natural_key, count(*) AS row_count, count(DISTINCT cells) AS versions
    FROM catalog_rows
    WHERE natural_key IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
), disputed AS (
    SELECT source_table, natural_key, cell.key AS name
    FROM catalog_rows, json_each(cells) AS cell
    GROUP BY ALL
    HAVING count(DISTINCT coalesce(cell.value::VARCHAR, 'null')) > 1
)
SELECT repeated.*, string_agg(name, ',' ORDER BY name) AS differing_columns
FROM repeated LEFT JOIN disputed USING (source_table, natural_key)
GROUP BY ALL
