-- Windows to recompute after rows written since 2026-04-03 00:00 UTC, and the window after each.
WITH d AS (
  SELECT to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start,
         count(*) FILTER (WHERE ingested_at >= TIMESTAMPTZ '2026-04-03 00:00:00+00')::BIGINT AS new_rows
  FROM play_inference WHERE event_timestamp IS NOT NULL GROUP BY 1
), changed AS (SELECT * FROM d WHERE new_rows > 0)
SELECT window_start, window_start + to_seconds(86400) AS window_end, 'changed' AS reason, new_rows FROM changed
UNION ALL
SELECT d.window_start, d.window_start + to_seconds(86400), 'next', 0
FROM d WHERE d.window_start IN (SELECT window_start + to_seconds(86400) FROM changed)
  AND d.window_start NOT IN (SELECT window_start FROM changed)
