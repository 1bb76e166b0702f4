-- uses: samples
SELECT team, position,
    least(floor(x_coord / 5), 23)::INTEGER AS cell_x,
    floor(y_coord / 5)::INTEGER AS cell_y,
    count(*) AS samples,
    avg(speed_mph) AS mean_speed_mph,
    count(*) / sum(count(*)) OVER (PARTITION BY team, position) AS share
FROM samples
WHERE play_status = 'ACTIVO' AND team IS NOT NULL AND position IS NOT NULL
    AND x_coord BETWEEN 0 AND 120 AND y_coord BETWEEN 0 AND 53.3
GROUP BY team, position, cell_x, cell_y
