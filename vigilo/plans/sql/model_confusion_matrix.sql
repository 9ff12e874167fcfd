-- Rows per daily group, label and prediction (both non-NULL).
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference
  WHERE event_timestamp IS NOT NULL AND predicted_caught IS NOT NULL AND actual_caught IS NOT NULL
)
SELECT window_start,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models,
       CASE WHEN grouping(fielder_position) = 0 THEN 'fielder_position'
            WHEN grouping(venue) = 0 THEN 'venue' END AS slice_key,
       CASE WHEN grouping(fielder_position) = 0 THEN fielder_position
            WHEN grouping(venue) = 0 THEN venue END AS slice_value,
       actual_caught AS label, predicted_caught AS prediction, count(*)::BIGINT AS n
FROM base
GROUP BY GROUPING SETS ((window_start, model_version, actual_caught, predicted_caught),
                        (window_start, actual_caught, predicted_caught),
                        (window_start, model_version, fielder_position, actual_caught, predicted_caught),
                        (window_start, fielder_position, actual_caught, predicted_caught),
                        (window_start, model_version, venue, actual_caught, predicted_caught),
                        (window_start, venue, actual_caught, predicted_caught))
