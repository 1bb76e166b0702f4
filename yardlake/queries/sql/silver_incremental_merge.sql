-- uses: silver_with_loads
SELECT * FROM silver_with_loads
