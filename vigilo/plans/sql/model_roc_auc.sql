-- ROC AUC of the score per unsliced daily group: share of (positive, negative) pairs ranked right, ties half.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), s AS (
  SELECT window_start,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models, score,
         count(*) FILTER (WHERE score IS NOT NULL AND actual_caught = 1) AS pos,
         count(*) FILTER (WHERE score IS NOT NULL AND actual_caught <> 1) AS neg
  FROM (SELECT *, CASE WHEN actual_caught IS NOT NULL AND isfinite(caught_probability) THEN caught_probability END AS score FROM base)
  GROUP BY GROUPING SETS ((window_start, model_version, score), (window_start, score))
), c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY window_start, model_version, all_models ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s
)
SELECT window_start, model_version, all_models, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM c GROUP BY ALL
