-- uses: fact_separation
SELECT * FROM fact_separation WHERE game_id = '2025_00_OXV_TZR'
