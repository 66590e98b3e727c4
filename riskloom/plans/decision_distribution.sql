-- Rows per decision and per tier for each model.
WITH d AS (SELECT model,
  CASE WHEN prob IS NULL OR isnan(prob) THEN NULL WHEN prob >= 0.5e0 THEN 'REJECT' ELSE 'APPROVE' END AS decision,
  CASE WHEN prob IS NULL OR isnan(prob) THEN NULL WHEN prob < 0.15e0 THEN 'LOW' WHEN prob < 0.35e0 THEN 'MEDIUM' ELSE 'HIGH' END AS tier
  FROM score_log)
SELECT model, 'decision' AS dimension, decision AS value, count(*) AS n FROM d GROUP BY ALL
UNION ALL
SELECT model, 'risk_segment', tier, count(*) FROM d GROUP BY ALL
