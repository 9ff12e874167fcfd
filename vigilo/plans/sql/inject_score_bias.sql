-- Add logit bias 1.0 from 2026-03-16 UTC and keyed noise (sd 0.1, seed 7) to valid scores; recompute predictions.
WITH s AS (SELECT *, CASE WHEN isfinite(caught_probability) AND caught_probability BETWEEN 0 AND 1 THEN round(1 / (1 + exp(-(ln(least(greatest(caught_probability, 1e-6), 1 - 1e-6) / (1 - least(greatest(caught_probability, 1e-6), 1 - 1e-6))) + CASE WHEN event_timestamp >= TIMESTAMPTZ '2026-03-16 00:00:00+00' THEN 1.0 ELSE 0.0 END + 0.1 * sqrt(-2 * ln(1 - ('0x' || substr(md5('bias_a:7:' || play_id), 1, 8))::BIGINT / 4294967296.0)) * cos(2 * pi() * ('0x' || substr(md5('bias_b:7:' || play_id), 1, 8))::BIGINT / 4294967296.0)))), 4) END AS new_score FROM play_inference)
SELECT play_id, game_id, event_timestamp, ingested_at, model_version, venue, launch_speed, launch_angle, hang_time, spray_angle, hit_distance, fielder_position, fielder_start_distance, CASE WHEN new_score IS NOT NULL THEN new_score ELSE caught_probability END AS caught_probability, CASE WHEN new_score IS NOT NULL THEN (new_score >= 0.5)::INTEGER ELSE predicted_caught END AS predicted_caught, actual_caught, score_warning
FROM s
