-- Count, percent null, mean, min and max of four columns per daily group, by column then window.
WITH n AS (WITH base AS (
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
         count(*) AS rows,
         [{'column_name': 'play_id', 'count': count(play_id)::BIGINT},
         {'column_name': 'game_id', 'count': count(game_id)::BIGINT},
         {'column_name': 'event_timestamp', 'count': count(event_timestamp)::BIGINT},
         {'column_name': 'ingested_at', 'count': count(ingested_at)::BIGINT},
         {'column_name': 'model_version', 'count': count(model_version)::BIGINT},
         {'column_name': 'venue', 'count': count(venue)::BIGINT},
         {'column_name': 'launch_speed', 'count': count(CASE WHEN isfinite(launch_speed) THEN launch_speed END)::BIGINT},
         {'column_name': 'launch_angle', 'count': count(CASE WHEN isfinite(launch_angle) THEN launch_angle END)::BIGINT},
         {'column_name': 'hang_time', 'count': count(CASE WHEN isfinite(hang_time) THEN hang_time END)::BIGINT},
         {'column_name': 'spray_angle', 'count': count(CASE WHEN isfinite(spray_angle) THEN spray_angle END)::BIGINT},
         {'column_name': 'hit_distance', 'count': count(CASE WHEN isfinite(hit_distance) THEN hit_distance END)::BIGINT},
         {'column_name': 'fielder_position', 'count': count(fielder_position)::BIGINT},
         {'column_name': 'fielder_start_distance', 'count': count(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END)::BIGINT},
         {'column_name': 'caught_probability', 'count': count(CASE WHEN isfinite(caught_probability) THEN caught_probability END)::BIGINT},
         {'column_name': 'predicted_caught', 'count': count(predicted_caught)::BIGINT},
         {'column_name': 'actual_caught', 'count': count(actual_caught)::BIGINT},
         {'column_name': 'score_warning', 'count': count(score_warning)::BIGINT}] AS l
  FROM base
  GROUP BY GROUPING SETS ((window_start, model_version), (window_start),
                        (window_start, model_version, fielder_position), (window_start, fielder_position),
                        (window_start, model_version, venue), (window_start, venue))
), u AS (SELECT window_start, model_version, all_models, slice_key, slice_value, rows, unnest(l, recursive := true) FROM g)
SELECT window_start, model_version, all_models, slice_key, slice_value, column_name, count, 100.0 * (rows - count) / rows AS percent_null FROM u), m AS (WITH base AS (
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
SELECT window_start, model_version, all_models, slice_key, slice_value, unnest(l, recursive := true) FROM g)
SELECT n.window_start, n.model_version, n.all_models, n.slice_key, n.slice_value, n.column_name, n.count, n.percent_null,
       m.avg, m.min, m.max
FROM n JOIN m ON m.window_start = n.window_start AND m.model_version IS NOT DISTINCT FROM n.model_version
             AND m.all_models = n.all_models AND m.slice_key IS NOT DISTINCT FROM n.slice_key
             AND m.slice_value IS NOT DISTINCT FROM n.slice_value AND m.column_name = n.column_name
WHERE n.column_name IN ('launch_speed', 'predicted_caught', 'hang_time', 'launch_angle')
ORDER BY n.column_name, n.window_start
