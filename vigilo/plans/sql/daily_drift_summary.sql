-- Per UTC day and model id: rows, mean valid launch speed, predicted and actual rates.
SELECT to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS day,
       model_version,
       count(*)::BIGINT AS n,
       round(avg(CASE WHEN isfinite(launch_speed) THEN launch_speed END), 1) AS avg_launch_speed,
       round(avg(predicted_caught), 3) AS pred_rate,
       round(avg(actual_caught), 3) AS actual_rate
FROM play_inference
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2
