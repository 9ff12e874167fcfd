-- Per UTC ingest day: rows, rows for earlier event days, event days touched, oldest event day.
WITH d AS (
  SELECT to_timestamp((epoch_us(ingested_at) // 86400000000) * 86400) AS ingest_day,
         to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS event_day
  FROM play_inference
)
SELECT ingest_day,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE event_day < ingest_day)::BIGINT AS late_rows,
       count(DISTINCT event_day)::BIGINT AS windows_touched,
       min(event_day) AS oldest_event_day
FROM d GROUP BY ingest_day
