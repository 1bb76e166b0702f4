-- uses: silver_with_loads
SELECT * EXCLUDE (load_no) FROM silver_with_loads
