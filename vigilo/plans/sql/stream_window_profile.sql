-- Per daily window and model id: rows, mean valid speed, predicted rate and accuracy.
SELECT to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start, model_version,
       count(*)::BIGINT AS rows, avg(CASE WHEN isfinite(launch_speed) THEN launch_speed END) AS avg_launch_speed,
       avg(predicted_caught) AS pred_rate,
       count(*) FILTER (WHERE predicted_caught = actual_caught)::DOUBLE
         / nullif(count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL), 0) AS accuracy
FROM play_inference WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
