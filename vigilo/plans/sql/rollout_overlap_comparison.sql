-- Per window scored by two or more model ids: each model's rows, rates, accuracy and mean score.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), m AS (
  SELECT window_start, model_version, count(*)::BIGINT AS rows, avg(predicted_caught) AS pred_rate,
         avg(actual_caught) AS actual_rate,
         count(*) FILTER (WHERE predicted_caught = actual_caught)::DOUBLE
           / nullif(count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL), 0) AS accuracy,
         avg(CASE WHEN NOT isnan(caught_probability) THEN caught_probability END) AS avg_score
  FROM base GROUP BY ALL
)
SELECT * FROM m WHERE window_start IN (SELECT window_start FROM m GROUP BY 1 HAVING count(*) >= 2)
