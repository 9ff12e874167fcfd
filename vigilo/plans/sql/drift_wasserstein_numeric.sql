-- Area between the distribution functions of consecutive daily groups, per continuous column.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), long AS (
  SELECT window_start, model_version, fielder_position, venue, c.column_name, CASE WHEN isfinite(c.value) THEN c.value END AS value
  FROM (SELECT *, unnest([{'column_name': 'launch_speed', 'value': launch_speed::DOUBLE}, {'column_name': 'launch_angle', 'value': launch_angle::DOUBLE},
                          {'column_name': 'hang_time', 'value': hang_time::DOUBLE}, {'column_name': 'spray_angle', 'value': spray_angle::DOUBLE},
                          {'column_name': 'hit_distance', 'value': hit_distance::DOUBLE}, {'column_name': 'fielder_start_distance', 'value': fielder_start_distance::DOUBLE},
                          {'column_name': 'caught_probability', 'value': caught_probability::DOUBLE}]) AS c FROM base)
), counts AS (
  SELECT window_start, CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version, grouping(model_version) = 1 AS all_models,
         CASE WHEN grouping(fielder_position) = 0 THEN 'fielder_position' WHEN grouping(venue) = 0 THEN 'venue' END AS slice_key,
         CASE WHEN grouping(fielder_position) = 0 THEN fielder_position WHEN grouping(venue) = 0 THEN venue END AS slice_value,
         column_name, value, count(value) AS n
  FROM long
  GROUP BY GROUPING SETS ((window_start, model_version, column_name, value), (window_start, column_name, value),
                          (window_start, model_version, fielder_position, column_name, value), (window_start, fielder_position, column_name, value),
                          (window_start, model_version, venue, column_name, value), (window_start, venue, column_name, value))
), both_sides AS (
  SELECT window_start, model_version, all_models, slice_key, slice_value, column_name, value, n AS cur, 0 AS cmp, true AS is_current FROM counts
  UNION ALL SELECT window_start + to_seconds(86400), model_version, all_models, slice_key, slice_value, column_name, value, 0, n, false FROM counts
), summed AS (
  SELECT window_start, model_version, all_models, slice_key, slice_value, column_name, value, sum(cur) AS cur, sum(cmp) AS cmp,
         bool_or(is_current) AS has_current, bool_or(NOT is_current) AS has_previous
  FROM both_sides GROUP BY ALL
), steps AS (
  SELECT *, sum(cur) OVER so_far / nullif(sum(cur) OVER pair, 0) - sum(cmp) OVER so_far / nullif(sum(cmp) OVER pair, 0) AS gap,
         lead(value) OVER (PARTITION BY window_start, model_version, all_models, slice_key, slice_value, column_name ORDER BY value NULLS FIRST) - value AS way
  FROM summed
  WINDOW pair AS (PARTITION BY window_start, model_version, all_models, slice_key, slice_value, column_name),
         so_far AS (PARTITION BY window_start, model_version, all_models, slice_key, slice_value, column_name ORDER BY value NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT window_start, model_version, all_models, slice_key, slice_value, column_name,
       CASE WHEN sum(cur) > 0 AND sum(cmp) > 0 THEN coalesce(sum(abs(gap) * way), 0) END AS wasserstein_distance,
       sum(cur)::BIGINT AS n_current, sum(cmp)::BIGINT AS n_compared
FROM steps GROUP BY ALL HAVING bool_or(has_current) AND bool_or(has_previous)
