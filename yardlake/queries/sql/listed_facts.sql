-- uses: fact_separation, dim_play
SELECT fact_separation.*, down, expected_coverage
FROM fact_separation JOIN dim_play USING (play_sk)
