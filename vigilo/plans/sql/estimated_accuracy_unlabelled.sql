-- Accuracy expected from calibrated scores beside measured accuracy, per unsliced daily group.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
)
SELECT window_start,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models,
       count(*) FILTER (WHERE isfinite(caught_probability) AND caught_probability BETWEEN 0 AND 1
                        AND predicted_caught IS NOT NULL)::BIGINT AS n_scored,
       avg(CASE WHEN isfinite(caught_probability) AND caught_probability BETWEEN 0 AND 1 AND predicted_caught IS NOT NULL
                THEN CASE WHEN predicted_caught = 1 THEN caught_probability ELSE 1 - caught_probability END END)
         AS estimated_accuracy,
       count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL)::BIGINT AS n_labelled,
       count(*) FILTER (WHERE predicted_caught = actual_caught)::DOUBLE
         / nullif(count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL), 0)
         AS measured_accuracy
FROM base GROUP BY GROUPING SETS ((window_start, model_version), (window_start))
