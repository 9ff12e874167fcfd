-- Linearly interpolated percentiles of valid values per daily group and numeric column.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), g AS (
  SELECT window_start,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models,
       CASE WHEN grouping(fielder_position) = 0 THEN 'fielder_position'
            WHEN grouping(venue) = 0 THEN 'venue' END AS slice_key,
       CASE WHEN grouping(fielder_position) = 0 THEN fielder_position
            WHEN grouping(venue) = 0 THEN venue END AS slice_value,
         [{'column_name': 'launch_speed', 'q': quantile_cont(CASE WHEN isfinite(launch_speed) THEN launch_speed END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'launch_angle', 'q': quantile_cont(CASE WHEN isfinite(launch_angle) THEN launch_angle END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'hang_time', 'q': quantile_cont(CASE WHEN isfinite(hang_time) THEN hang_time END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'spray_angle', 'q': quantile_cont(CASE WHEN isfinite(spray_angle) THEN spray_angle END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'hit_distance', 'q': quantile_cont(CASE WHEN isfinite(hit_distance) THEN hit_distance END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'fielder_start_distance', 'q': quantile_cont(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'caught_probability', 'q': quantile_cont(CASE WHEN isfinite(caught_probability) THEN caught_probability END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'predicted_caught', 'q': quantile_cont(predicted_caught, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'actual_caught', 'q': quantile_cont(actual_caught, [0.05, 0.25, 0.5, 0.75, 0.95])}] AS l
  FROM base
  GROUP BY GROUPING SETS ((window_start, model_version), (window_start),
                        (window_start, model_version, fielder_position), (window_start, fielder_position),
                        (window_start, model_version, venue), (window_start, venue))
), u AS (SELECT window_start, model_version, all_models, slice_key, slice_value, unnest(l, recursive := true) FROM g)
SELECT window_start, model_version, all_models, slice_key, slice_value, column_name, q[1] AS p05, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p95 FROM u
