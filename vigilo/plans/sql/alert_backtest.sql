WITH log AS (
  SELECT date_trunc('day', ingested_at) + INTERVAL 1 DAY AS arrived, date_trunc('day', event_timestamp) AS window_start,
         model_version, predicted_caught = actual_caught AS correct, ingested_at
  FROM play_inference
), runs AS (
  SELECT DISTINCT arrived AS run_at FROM log WHERE arrived IS NOT NULL
), newest AS (
  SELECT run_at, (SELECT max(window_start) FROM log WHERE ingested_at < run_at) AS window_start FROM runs
), seen AS (
  SELECT run_at, model_version, grouping(model_version) AS pooled, avg(correct::INT) AS accuracy
  FROM newest JOIN log USING (window_start) WHERE ingested_at < run_at
  GROUP BY GROUPING SETS ((run_at, model_version), (run_at))
), final AS (
  SELECT window_start, model_version, grouping(model_version) AS pooled, avg(correct::INT) AS accuracy
  FROM log GROUP BY GROUPING SETS ((window_start, model_version), (window_start))
), v AS (
  SELECT run_at, window_start,
         (SELECT min(accuracy) FROM seen WHERE seen.run_at = newest.run_at) AS value,
         (SELECT min(accuracy) FROM final WHERE final.window_start = newest.window_start) AS final_value
  FROM newest
)
SELECT run_at, window_start, value, value < 0.85 AS triggered, final_value, final_value < 0.85 AS final_triggered,
       (value < 0.85) <> (final_value < 0.85) AS overturned
FROM v
