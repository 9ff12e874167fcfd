-- Accuracy alert: newest window's worst unsliced accuracy below 0.85 (strict).
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), acc AS (
  SELECT window_start,
         (count(*) FILTER (WHERE predicted_caught = actual_caught))::DOUBLE
           / nullif(count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL), 0) AS a
  FROM base GROUP BY GROUPING SETS ((window_start, model_version), (window_start))
), v AS (
  SELECT (SELECT min(a) FROM acc WHERE acc.window_start = (SELECT max(window_start) FROM acc)) AS value
)
SELECT value, 0.85::DOUBLE AS threshold, CASE WHEN value IS NOT NULL THEN value < 0.85 END AS triggered FROM v
