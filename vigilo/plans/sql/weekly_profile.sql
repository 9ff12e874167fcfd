-- Rows and accuracy for daily and Monday-aligned weekly windows, per model and venue slice.
SELECT '1 day' AS granularity, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) + to_seconds(86400) AS window_end,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models,
       CASE WHEN grouping(venue) = 0 THEN 'venue' END AS slice_key,
       CASE WHEN grouping(venue) = 0 THEN venue END AS slice_value,
       count(*)::BIGINT AS count,
       count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL)::BIGINT AS labelled,
       count(*) FILTER (WHERE predicted_caught = actual_caught)::DOUBLE
         / nullif(count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL), 0) AS accuracy_score
FROM play_inference WHERE event_timestamp IS NOT NULL
GROUP BY GROUPING SETS ((to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400), model_version), (to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400)), (to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400), model_version, venue), (to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400), venue))
UNION ALL
SELECT '1 week' AS granularity, to_timestamp(((epoch_us(event_timestamp) - 345600000000) // 604800000000) * 604800 + 345600) AS window_start, to_timestamp(((epoch_us(event_timestamp) - 345600000000) // 604800000000) * 604800 + 345600) + to_seconds(604800) AS window_end,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models,
       CASE WHEN grouping(venue) = 0 THEN 'venue' END AS slice_key,
       CASE WHEN grouping(venue) = 0 THEN venue END AS slice_value,
       count(*)::BIGINT AS count,
       count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL)::BIGINT AS labelled,
       count(*) FILTER (WHERE predicted_caught = actual_caught)::DOUBLE
         / nullif(count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL), 0) AS accuracy_score
FROM play_inference WHERE event_timestamp IS NOT NULL
GROUP BY GROUPING SETS ((to_timestamp(((epoch_us(event_timestamp) - 345600000000) // 604800000000) * 604800 + 345600), model_version), (to_timestamp(((epoch_us(event_timestamp) - 345600000000) // 604800000000) * 604800 + 345600)), (to_timestamp(((epoch_us(event_timestamp) - 345600000000) // 604800000000) * 604800 + 345600), model_version, venue), (to_timestamp(((epoch_us(event_timestamp) - 345600000000) // 604800000000) * 604800 + 345600), venue))
