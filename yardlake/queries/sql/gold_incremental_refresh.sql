-- uses: trajectories_with_loads
SELECT * FROM trajectories_with_loads
