-- Log loss (score clipped to [1e-15, 1 - 1e-15]) and Brier score per unsliced daily group.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
)
SELECT window_start,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models, count(p)::BIGINT AS n,
       avg(-(actual_caught * ln(least(greatest(p, 1e-15), 1 - 1e-15))
             + (1 - actual_caught) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) FILTER (WHERE p IS NOT NULL) AS log_loss,
       avg(power(p - actual_caught, 2)) AS brier
FROM (SELECT *, CASE WHEN actual_caught IS NOT NULL AND isfinite(caught_probability) AND caught_probability BETWEEN 0 AND 1
                     THEN caught_probability END AS p FROM base)
GROUP BY GROUPING SETS ((window_start, model_version), (window_start))
