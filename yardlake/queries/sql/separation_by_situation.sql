-- uses: listed_facts
SELECT ['both', 'down', 'coverage', 'all'][grouping(down, expected_coverage) + 1] AS level,
    down, expected_coverage,
    count(*) AS fact_rows,
    count(DISTINCT play_sk) AS plays,
    avg(separation_yards) AS mean_separation,
    median(separation_yards) AS median_separation
FROM listed_facts
GROUP BY CUBE (down, expected_coverage)
HAVING count(*) > 0
