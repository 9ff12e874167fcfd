-- Mean, minimum and maximum of valid values of each numeric column per daily group.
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
         [{'column_name': 'launch_speed', 'avg': avg(CASE WHEN isfinite(launch_speed) THEN launch_speed END), 'min': min(CASE WHEN isfinite(launch_speed) THEN launch_speed END)::DOUBLE, 'max': max(CASE WHEN isfinite(launch_speed) THEN launch_speed END)::DOUBLE},
         {'column_name': 'launch_angle', 'avg': avg(CASE WHEN isfinite(launch_angle) THEN launch_angle END), 'min': min(CASE WHEN isfinite(launch_angle) THEN launch_angle END)::DOUBLE, 'max': max(CASE WHEN isfinite(launch_angle) THEN launch_angle END)::DOUBLE},
         {'column_name': 'hang_time', 'avg': avg(CASE WHEN isfinite(hang_time) THEN hang_time END), 'min': min(CASE WHEN isfinite(hang_time) THEN hang_time END)::DOUBLE, 'max': max(CASE WHEN isfinite(hang_time) THEN hang_time END)::DOUBLE},
         {'column_name': 'spray_angle', 'avg': avg(CASE WHEN isfinite(spray_angle) THEN spray_angle END), 'min': min(CASE WHEN isfinite(spray_angle) THEN spray_angle END)::DOUBLE, 'max': max(CASE WHEN isfinite(spray_angle) THEN spray_angle END)::DOUBLE},
         {'column_name': 'hit_distance', 'avg': avg(CASE WHEN isfinite(hit_distance) THEN hit_distance END), 'min': min(CASE WHEN isfinite(hit_distance) THEN hit_distance END)::DOUBLE, 'max': max(CASE WHEN isfinite(hit_distance) THEN hit_distance END)::DOUBLE},
         {'column_name': 'fielder_start_distance', 'avg': avg(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END), 'min': min(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END)::DOUBLE, 'max': max(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END)::DOUBLE},
         {'column_name': 'caught_probability', 'avg': avg(CASE WHEN isfinite(caught_probability) THEN caught_probability END), 'min': min(CASE WHEN isfinite(caught_probability) THEN caught_probability END)::DOUBLE, 'max': max(CASE WHEN isfinite(caught_probability) THEN caught_probability END)::DOUBLE},
         {'column_name': 'predicted_caught', 'avg': avg(predicted_caught), 'min': min(predicted_caught)::DOUBLE, 'max': max(predicted_caught)::DOUBLE},
         {'column_name': 'actual_caught', 'avg': avg(actual_caught), 'min': min(actual_caught)::DOUBLE, 'max': max(actual_caught)::DOUBLE}] AS l
  FROM base
  GROUP BY GROUPING SETS ((window_start, model_version), (window_start),
                        (window_start, model_version, fielder_position), (window_start, fielder_position),
                        (window_start, model_version, venue), (window_start, venue))
)
SELECT window_start, model_version, all_models, slice_key, slice_value, unnest(l, recursive := true) FROM g
