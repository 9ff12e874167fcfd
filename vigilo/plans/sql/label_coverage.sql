-- Per unsliced daily group: labelled share, rows logged a day or more late, largest logging lag.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start,
         (epoch_us(ingested_at) - epoch_us(event_timestamp))::DOUBLE AS lag_us
  FROM play_inference WHERE event_timestamp IS NOT NULL
)
SELECT window_start,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models,
       count(*)::BIGINT AS rows,
       count(actual_caught)::BIGINT AS labelled,
       count(actual_caught)::DOUBLE / count(*) AS label_share,
       count(*) FILTER (WHERE lag_us >= 86400000000)::BIGINT AS late_rows,
       max(lag_us) / 3600000000.0 AS max_ingest_lag_hours
FROM base
GROUP BY GROUPING SETS ((window_start, model_version), (window_start))
