-- uses: typed_games, typed_plays, typed_players
WITH checks AS (
    SELECT 'game_csv' AS source_table, count(*) AS checked, unnest([
        ('game_id_valido', 'drop', count(game_id)),
        ('equipos_validos', 'drop', count(home_team || away_team)),
        ('temporada_coherente', 'monitor', count(*) FILTER (season BETWEEN 2000 AND 2026)),
        ('temperatura_logica', 'monitor', count(*) FILTER (temperature_f BETWEEN -20 AND 120))
    ]) AS outcome FROM typed_games
    UNION ALL
    SELECT 'play_csv', count(*), unnest([
        ('llaves_jugada_validas', 'drop', count(play_id || game_id)),
        ('down_valido', 'monitor', count(*) FILTER (down BETWEEN 1 AND 4)),
        ('quarter_valido', 'monitor', count(*) FILTER (quarter SIMILAR TO ' *[+]?0*[1-5] *')),
        ('distancia_positiva', 'monitor', count(*) FILTER (distance_to_first >= 0))
    ]) FROM typed_plays
    UNION ALL
    SELECT 'player_csv', count(*), unnest([
        ('player_id_valido', 'drop', count(player_sk)),
        ('nombre_valido', 'drop', count(full_name)),
        ('peso_coherente', 'monitor', count(*) FILTER (weight_lbs BETWEEN 140 AND 400)),
        ('estatura_coherente', 'monitor', count(*) FILTER (height_in BETWEEN 60 AND 90))
    ]) FROM typed_players
)
SELECT source_table, outcome[1] AS rule_name, outcome[2] AS action,
    outcome[3] AS passed, checked - outcome[3] AS failed
FROM checks
