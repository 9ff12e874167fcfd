-- Each timed row once per granularity: hour and day windows aligned to the epoch, weeks to Monday.
WITH t AS (
  SELECT play_id, ingested_at, event_timestamp, epoch_us(event_timestamp) AS us
  FROM play_inference WHERE event_timestamp IS NOT NULL
)
SELECT play_id, ingested_at, event_timestamp, '1 hour' AS granularity,
       to_timestamp((us // 3600000000) * 3600) AS window_start,
       to_timestamp((us // 3600000000) * 3600 + 3600) AS window_end FROM t
UNION ALL
SELECT play_id, ingested_at, event_timestamp, '1 day',
       to_timestamp((us // 86400000000) * 86400), to_timestamp((us // 86400000000) * 86400 + 86400) FROM t
UNION ALL
SELECT play_id, ingested_at, event_timestamp, '1 week',
       to_timestamp(((us - 345600000000) // 604800000000) * 604800 + 345600),
       to_timestamp(((us - 345600000000) // 604800000000) * 604800 + 345600 + 604800) FROM t
