WITH s AS (
  SELECT l.SK_ID_CURR, split, any_value(a.TARGET) AS y,
         max(CASE WHEN model = 'logit_v1' THEN prob END) AS old, max(CASE WHEN model = 'gbm_v2' THEN prob END) AS new
  FROM score_log l JOIN applications a USING (SK_ID_CURR)
  WHERE prob IS NOT NULL AND NOT isnan(prob)
  GROUP BY 1, 2
)
SELECT split, CASE WHEN old >= 0.5 THEN 'REJECT' ELSE 'APPROVE' END AS baseline_decision,
       CASE WHEN new >= 0.5 THEN 'REJECT' ELSE 'APPROVE' END AS candidate_decision,
       count(*) AS applicants, CAST(sum(y) AS BIGINT) AS defaults, sum(y) / count(*) AS default_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM s WHERE old IS NOT NULL AND new IS NOT NULL
GROUP BY 1, 2, 3
