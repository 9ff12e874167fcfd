-- Per daily window with labelled rows: pooled accuracy and whether it is below 0.85.
SELECT to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start,
       count(*)::BIGINT AS labelled,
       count(*) FILTER (WHERE predicted_caught = actual_caught)::DOUBLE / count(*) AS accuracy,
       count(*) FILTER (WHERE predicted_caught = actual_caught)::DOUBLE / count(*) < 0.85 AS triggered
FROM play_inference
WHERE event_timestamp IS NOT NULL AND predicted_caught IS NOT NULL AND actual_caught IS NOT NULL
GROUP BY 1
