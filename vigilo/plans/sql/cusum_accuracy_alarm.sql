-- One-sided CUSUM over pooled daily accuracy: target 0.94, slack 0.02, alarm above 0.2.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), s AS (
  SELECT window_start, count(*) FILTER (WHERE predicted_caught = actual_caught)::DOUBLE
           / count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL) AS a
  FROM base GROUP BY 1
  HAVING count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL) > 0
), c AS (
  SELECT window_start, a, sum(0.94 - a - 0.02) OVER (ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cs
  FROM s
), m AS (
  SELECT *, least(0.0, min(cs) OVER (ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS mn FROM c
)
SELECT window_start, a AS accuracy, cs - mn AS cusum, cs - mn > 0.2 AS alarm FROM m
