-- One-row health check of the log.
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE hang_time IS NULL OR isnan(hang_time))::BIGINT AS hang_time_nulls,
       count(*) FILTER (WHERE launch_angle < 0)::BIGINT AS neg_launch_angle,
       count(*) FILTER (WHERE event_timestamp IS NULL)::BIGINT AS null_ts,
       min(event_timestamp) AS min_ts,
       max(event_timestamp) AS max_ts
FROM play_inference
