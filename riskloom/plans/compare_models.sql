-- Test AUC and KS per model and gains over the baseline in percentage points.
WITH s AS (SELECT l.SK_ID_CURR, l.model, l.split, l.prob, a.TARGET FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob)), c AS (SELECT model, split, prob, CAST(sum(TARGET) AS BIGINT) pos, CAST(count(*) - sum(TARGET) AS BIGINT) neg FROM s GROUP BY model, split, prob),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model, split) AS P, sum(neg) OVER (PARTITION BY model, split) AS N FROM c WINDOW w AS (PARTITION BY model, split ORDER BY prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT model, split, tp / P - fp / N AS gap, row_number() OVER (PARTITION BY model, split ORDER BY tp / P - fp / N DESC, prob DESC) AS r FROM cum),
a AS (SELECT model, split, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2e0)) / (max(P) * max(N)) END AS auc, max(P) AS P, max(N) AS N FROM cum GROUP BY model, split),
m AS (SELECT a.model, a.auc, CASE WHEN P > 0 AND N > 0 THEN k.gap END AS ks FROM a JOIN k ON a.model = k.model AND a.split = k.split AND k.r = 1 WHERE a.split = 'test')
SELECT m.model, m.auc, m.ks, 100 * (m.auc - b.auc) AS auc_gain, 100 * (m.ks - b.ks) AS ks_gain FROM m LEFT JOIN (SELECT * FROM m WHERE model = 'logit_v1') b ON TRUE
