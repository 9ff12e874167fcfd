-- Two-sample Kolmogorov-Smirnov statistic between consecutive unsliced daily groups.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), groups AS (
  SELECT window_start,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models FROM base GROUP BY GROUPING SETS ((window_start, model_version), (window_start))
), pairs AS (
  SELECT c.window_start, c.model_version, c.all_models FROM groups c JOIN groups p
    ON p.window_start + to_seconds(86400) = c.window_start AND c.model_version IS NOT DISTINCT FROM p.model_version AND c.all_models = p.all_models
), v AS (
  SELECT window_start, model_version, 'launch_speed' AS column_name, (CASE WHEN isfinite(launch_speed) THEN launch_speed END)::DOUBLE AS value FROM base WHERE (CASE WHEN isfinite(launch_speed) THEN launch_speed END) IS NOT NULL
  UNION ALL SELECT window_start, model_version, 'launch_angle' AS column_name, (CASE WHEN isfinite(launch_angle) THEN launch_angle END)::DOUBLE AS value FROM base WHERE (CASE WHEN isfinite(launch_angle) THEN launch_angle END) IS NOT NULL
  UNION ALL SELECT window_start, model_version, 'hang_time' AS column_name, (CASE WHEN isfinite(hang_time) THEN hang_time END)::DOUBLE AS value FROM base WHERE (CASE WHEN isfinite(hang_time) THEN hang_time END) IS NOT NULL
  UNION ALL SELECT window_start, model_version, 'spray_angle' AS column_name, (CASE WHEN isfinite(spray_angle) THEN spray_angle END)::DOUBLE AS value FROM base WHERE (CASE WHEN isfinite(spray_angle) THEN spray_angle END) IS NOT NULL
  UNION ALL SELECT window_start, model_version, 'hit_distance' AS column_name, (CASE WHEN isfinite(hit_distance) THEN hit_distance END)::DOUBLE AS value FROM base WHERE (CASE WHEN isfinite(hit_distance) THEN hit_distance END) IS NOT NULL
  UNION ALL SELECT window_start, model_version, 'fielder_start_distance' AS column_name, (CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END)::DOUBLE AS value FROM base WHERE (CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END) IS NOT NULL
  UNION ALL SELECT window_start, model_version, 'caught_probability' AS column_name, (CASE WHEN isfinite(caught_probability) THEN caught_probability END)::DOUBLE AS value FROM base WHERE (CASE WHEN isfinite(caught_probability) THEN caught_probability END) IS NOT NULL
), hist AS (
  SELECT window_start,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models, column_name, value, count(*) AS n FROM v GROUP BY GROUPING SETS ((window_start, model_version, column_name, value), (window_start, column_name, value))
), paired AS (
  SELECT p.window_start, p.model_version, p.all_models, h.column_name, h.value,
         sum(CASE WHEN h.window_start = p.window_start THEN h.n ELSE 0 END) AS cur,
         sum(CASE WHEN h.window_start <> p.window_start THEN h.n ELSE 0 END) AS cmp
  FROM pairs p JOIN hist h
    ON (h.window_start = p.window_start OR h.window_start + to_seconds(86400) = p.window_start) AND h.model_version IS NOT DISTINCT FROM p.model_version AND h.all_models = p.all_models
  GROUP BY ALL
), cdf AS (
  SELECT *, sum(cur) OVER w AS fc, sum(cmp) OVER w AS fp,
         sum(cur) OVER t AS tc, sum(cmp) OVER t AS tp
  FROM paired
  WINDOW w AS (PARTITION BY window_start, model_version, all_models, column_name ORDER BY value
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         t AS (PARTITION BY window_start, model_version, all_models, column_name)
), ks AS (
  SELECT window_start, model_version, all_models, column_name,
         CASE WHEN max(tc) > 0 AND max(tp) > 0 THEN max(abs(fc::DOUBLE / tc - fp::DOUBLE / tp)) END AS ks_statistic,
         max(tc)::BIGINT AS n_current, max(tp)::BIGINT AS n_compared
  FROM cdf GROUP BY ALL
), rows AS (SELECT p.*, c.column_name FROM pairs p, (SELECT unnest(['launch_speed', 'launch_angle', 'hang_time', 'spray_angle', 'hit_distance', 'fielder_start_distance', 'caught_probability']) AS column_name) c)
SELECT r.window_start, r.model_version, r.all_models, r.column_name, k.ks_statistic,
       coalesce(k.n_current, 0)::BIGINT AS n_current, coalesce(k.n_compared, 0)::BIGINT AS n_compared
FROM rows r LEFT JOIN ks k
  ON k.window_start = r.window_start AND k.model_version IS NOT DISTINCT FROM r.model_version AND k.all_models = r.all_models AND k.column_name = r.column_name
