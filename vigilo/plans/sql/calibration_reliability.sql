-- Reliability table per model (and pooled) over all windows: ten score bins and the calibration error.
WITH r AS (
  SELECT model_version, least(floor(10 * caught_probability), 9)::INTEGER AS bin, caught_probability AS s,
         actual_caught AS y
  FROM play_inference
  WHERE actual_caught IS NOT NULL AND isfinite(caught_probability) AND caught_probability BETWEEN 0 AND 1
), b AS (
  SELECT CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
         grouping(model_version) = 1 AS all_models, bin, count(*)::BIGINT AS n, avg(s) AS mean_score, avg(y) AS observed_rate
  FROM r GROUP BY GROUPING SETS ((model_version, bin), (bin))
)
SELECT model_version, all_models, bin, n, mean_score, observed_rate,
       sum(n * abs(mean_score - observed_rate)) OVER w / sum(n) OVER w AS ece
FROM b WINDOW w AS (PARTITION BY model_version, all_models)
