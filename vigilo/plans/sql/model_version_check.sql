-- Model ids as written against the registry: exact match, canonical spelling, rows outside the live period.
WITH per AS (
  SELECT model_version, count(*)::BIGINT AS rows FROM play_inference GROUP BY model_version
), canon AS (
  SELECT p.model_version, r.model_version AS canonical, r.rollout_at, r.retired_at
  FROM per p LEFT JOIN model_versions r ON lower(trim(p.model_version)) = lower(trim(r.model_version))
)
SELECT p.model_version, p.rows,
       EXISTS (SELECT 1 FROM model_versions r WHERE r.model_version = p.model_version) AS known,
       c.canonical,
       CASE WHEN c.canonical IS NOT NULL AND c.rollout_at IS NOT NULL THEN
         (SELECT count(*) FROM play_inference l
          WHERE l.model_version = p.model_version AND l.event_timestamp IS NOT NULL
            AND (l.event_timestamp < c.rollout_at OR (c.retired_at IS NOT NULL AND l.event_timestamp >= c.retired_at)))
       END::BIGINT AS outside_live
FROM per p JOIN canon c USING (model_version)
