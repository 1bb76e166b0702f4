-- uses: trajectories_with_loads
SELECT * EXCLUDE (late_samples) FROM trajectories_with_loads
