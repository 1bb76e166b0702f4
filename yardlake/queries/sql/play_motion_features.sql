-- uses: silver_tracking
SELECT game_id, play_id,
    avg(speed_mph) AS mean_vel, max(speed_mph) AS max_vel, min(speed_mph) AS min_vel,
    coalesce(avg(acceleration_m_s2), 0) AS mean_acc,
    coalesce(max(acceleration_m_s2), 0) AS max_acc,
    coalesce(min(acceleration_m_s2), 0) AS min_acc
FROM silver_tracking
GROUP BY ALL
