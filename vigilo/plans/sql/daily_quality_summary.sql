-- Per UTC day: rows, NULL hang times and negative launch angles.
SELECT to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS day,
       count(*)::BIGINT AS n,
       count(*) FILTER (WHERE hang_time IS NULL)::BIGINT AS hang_time_nulls,
       count(*) FILTER (WHERE launch_angle < 0)::BIGINT AS bad_launch_angle
FROM play_inference
GROUP BY 1
ORDER BY 1 NULLS LAST
