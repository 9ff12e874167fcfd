-- Precision, recall and positive rate at thresholds 0.05, 0.10, ..., 0.95 per model (and pooled).
WITH r AS (
  SELECT model_version, caught_probability AS s, actual_caught AS y FROM play_inference
  WHERE actual_caught IS NOT NULL AND isfinite(caught_probability)
), t AS (SELECT round(k * 0.05, 2) AS threshold FROM range(1, 20) g(k)),
a AS (
  SELECT CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
         grouping(model_version) = 1 AS all_models, threshold,
         count(*) FILTER (WHERE s >= threshold AND y = 1) AS tp, count(*) FILTER (WHERE s >= threshold) AS pp,
         count(*) FILTER (WHERE y = 1) AS ap, count(*) AS rows
  FROM r, t GROUP BY GROUPING SETS ((model_version, threshold), (threshold))
)
SELECT model_version, all_models, threshold::DOUBLE AS threshold, tp::DOUBLE / nullif(pp, 0) AS precision,
       tp::DOUBLE / nullif(ap, 0) AS recall, pp::DOUBLE / nullif(rows, 0) AS positive_rate
FROM a
