-- Five most frequent values of each discrete column per unsliced daily group (ties by smaller value).
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), v AS (
  SELECT window_start, model_version, 'venue' AS column_name, venue::VARCHAR AS value FROM base WHERE venue IS NOT NULL
  UNION ALL SELECT window_start, model_version, 'fielder_position' AS column_name, fielder_position::VARCHAR AS value FROM base WHERE fielder_position IS NOT NULL
  UNION ALL SELECT window_start, model_version, 'score_warning' AS column_name, score_warning::VARCHAR AS value FROM base WHERE score_warning IS NOT NULL
  UNION ALL SELECT window_start, model_version, 'predicted_caught' AS column_name, predicted_caught::VARCHAR AS value FROM base WHERE predicted_caught IS NOT NULL
  UNION ALL SELECT window_start, model_version, 'actual_caught' AS column_name, actual_caught::VARCHAR AS value FROM base WHERE actual_caught IS NOT NULL
), c AS (
  SELECT window_start,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models, column_name, value, count(*)::BIGINT AS n FROM v GROUP BY GROUPING SETS ((window_start, model_version, column_name, value), (window_start, column_name, value))
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, model_version, all_models, column_name
                               ORDER BY n DESC, value) AS rank FROM c
)
SELECT window_start, model_version, all_models, column_name, rank::INTEGER AS rank, value, n FROM r WHERE rank <= 5
