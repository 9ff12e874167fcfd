-- Per daily group and class 0/1: precision, recall, F1 and their macro means over non-NULL values.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), c AS (
  SELECT window_start,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models,
       CASE WHEN grouping(fielder_position) = 0 THEN 'fielder_position'
            WHEN grouping(venue) = 0 THEN 'venue' END AS slice_key,
       CASE WHEN grouping(fielder_position) = 0 THEN fielder_position
            WHEN grouping(venue) = 0 THEN venue END AS slice_value, cls,
         count(*) FILTER (WHERE predicted_caught = cls AND actual_caught = cls) AS tp,
         count(*) FILTER (WHERE predicted_caught = cls) AS pp, count(*) FILTER (WHERE actual_caught = cls) AS ap
  FROM (SELECT *, unnest([0, 1]) AS cls FROM base WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL)
  GROUP BY GROUPING SETS ((window_start, model_version, cls), (window_start, cls),
                        (window_start, model_version, fielder_position, cls), (window_start, fielder_position, cls),
                        (window_start, model_version, venue, cls), (window_start, venue, cls))
), m AS (
  SELECT *, tp::DOUBLE / nullif(pp, 0) AS precision, tp::DOUBLE / nullif(ap, 0) AS recall FROM c
), f AS (
  SELECT *, 2 * precision * recall / nullif(precision + recall, 0) AS f1 FROM m
)
SELECT window_start, model_version, all_models, slice_key, slice_value, cls::INTEGER AS class, precision, recall, f1,
       avg(precision) OVER w AS macro_precision, avg(recall) OVER w AS macro_recall, avg(f1) OVER w AS macro_f1
FROM f WINDOW w AS (PARTITION BY window_start, model_version, all_models, slice_key, slice_value)
