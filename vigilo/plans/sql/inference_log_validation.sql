-- Per model id as written: rows, rates, accuracy (NULL side counts as wrong), mean valid speed.
SELECT model_version,
       count(*)::BIGINT AS rows,
       round(avg(predicted_caught), 3) AS pred_rate,
       round(avg(actual_caught), 3) AS actual_rate,
       round(avg(CASE WHEN predicted_caught = actual_caught THEN 1 ELSE 0 END), 3) AS accuracy,
       round(avg(CASE WHEN isfinite(launch_speed) THEN launch_speed END), 1) AS avg_launch_speed
FROM play_inference
GROUP BY model_version
ORDER BY model_version
