-- Mean absolute and squared error of the predicted distance per daily window, model and venue.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start,
         CASE WHEN isfinite(predicted_distance) AND isfinite(actual_distance) THEN predicted_distance - actual_distance END AS e
  FROM distance_inference WHERE event_timestamp IS NOT NULL
)
SELECT window_start, CASE WHEN grouping(model_id) = 0 THEN model_id END AS model_id, grouping(model_id) = 1 AS all_models,
       CASE WHEN grouping(venue) = 0 THEN 'venue' END AS slice_key, CASE WHEN grouping(venue) = 0 THEN venue END AS slice_value,
       count(*) AS count, count(e) AS labelled, avg(abs(e)) AS mean_absolute_error, avg(e * e) AS mean_squared_error
FROM base
GROUP BY GROUPING SETS ((window_start, model_id), (window_start), (window_start, model_id, venue), (window_start, venue))
