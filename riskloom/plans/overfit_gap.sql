-- Train minus test AUC per model with a verdict.
WITH s AS (SELECT l.SK_ID_CURR, l.model, l.split, l.prob, a.TARGET FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob)), c AS (SELECT model, split, prob, CAST(sum(TARGET) AS BIGINT) pos, CAST(count(*) - sum(TARGET) AS BIGINT) neg FROM s GROUP BY model, split, prob),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model, split) AS P, sum(neg) OVER (PARTITION BY model, split) AS N FROM c WINDOW w AS (PARTITION BY model, split ORDER BY prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
a AS (SELECT model, split, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2e0)) / (max(P) * max(N)) END AS auc FROM cum GROUP BY model, split),
p AS (SELECT model, max(CASE WHEN split = 'train' THEN auc END) AS auc_train, max(CASE WHEN split = 'test' THEN auc END) AS auc_test FROM a GROUP BY model)
SELECT model, auc_train, auc_test, auc_train - auc_test AS gap,
  CASE WHEN auc_train - auc_test IS NULL THEN NULL WHEN auc_train - auc_test < 0.01e0 THEN 'none' WHEN auc_train - auc_test < 0.03e0 THEN 'slight' ELSE 'significant' END AS verdict
FROM p
