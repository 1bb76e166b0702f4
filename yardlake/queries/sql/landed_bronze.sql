-- uses: decoded_routes, rescued_members
SELECT game_id, play_id, play_status, player_id, player_name, position, team,
    x_coord, y_coord, speed_mph, acceleration_m_s2, heart_rate_bpm, stamina_pct, timestamp,
    rescued_fields, doc IS NULL AS malformed, source_file
FROM decoded_routes
LEFT JOIN (
    SELECT source_file, line_no, string_agg(field_name, ',' ORDER BY field_name) AS rescued_fields
    FROM rescued_members
    GROUP BY ALL
) USING (source_file, line_no)
WHERE route = 'files'
