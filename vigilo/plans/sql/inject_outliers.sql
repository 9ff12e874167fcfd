-- Set launch_angle to -15.0 on UTC day 2026-03-20 where the keyed draw u('outlier') (seed 7) is below 0.1.
SELECT play_id, game_id, event_timestamp, ingested_at, model_version, venue, launch_speed, CASE WHEN (epoch_us(event_timestamp) // 86400000000) * 86400 = epoch(TIMESTAMPTZ '2026-03-20 00:00:00+00') AND ('0x' || substr(md5('outlier:7:' || play_id), 1, 8))::BIGINT / 4294967296.0 < 0.1 THEN -15.0 ELSE launch_angle END AS launch_angle, hang_time, spray_angle, hit_distance, fielder_position, fielder_start_distance, caught_probability, predicted_caught, actual_caught, score_warning
FROM play_inference
