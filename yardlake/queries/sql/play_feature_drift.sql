-- uses: silver_tracking, live_samples
WITH readings AS (
    SELECT false AS live, game_id, play_id, speed_mph, acceleration_m_s2 AS acc
    FROM silver_tracking
    UNION ALL
    SELECT true, game_id, play_id, speed_mph,
        round(acceleration_m_s2::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
    FROM live_samples
), plays AS (
    SELECT live, avg(speed_mph) AS mean_vel, max(speed_mph) AS max_vel, min(speed_mph) AS min_vel,
        coalesce(avg(acc), 0) AS mean_acc, coalesce(max(acc), 0) AS max_acc,
        coalesce(min(acc), 0) AS min_acc
    FROM readings
    WHERE game_id IS NOT NULL AND play_id NOT LIKE 'huddle%'
    GROUP BY live, game_id, play_id
)
SELECT feature,
    count(*) FILTER (NOT live) AS history_plays,
    avg(value) FILTER (NOT live) AS history_mean,
    stddev_pop(value) FILTER (NOT live) AS history_stddev,
    count(*) FILTER (live) AS live_plays,
    avg(value) FILTER (live) AS live_mean,
    stddev_pop(value) FILTER (live) AS live_stddev,
    if(history_stddev > 1e-9, (live_mean - history_mean) / history_stddev, NULL) AS shift
FROM (UNPIVOT plays ON COLUMNS(* EXCLUDE (live)) INTO NAME feature VALUE value)
GROUP BY feature
