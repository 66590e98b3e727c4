-- Size, default rate, AUC, Gini, KS and average precision per model and sample.
WITH s AS (SELECT l.SK_ID_CURR, l.model, l.split, l.prob, a.TARGET FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob)), c AS (SELECT model, split, prob, CAST(sum(TARGET) AS BIGINT) pos, CAST(count(*) - sum(TARGET) AS BIGINT) neg FROM s GROUP BY model, split, prob),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model, split) AS P, sum(neg) OVER (PARTITION BY model, split) AS N FROM c WINDOW w AS (PARTITION BY model, split ORDER BY prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT model, split, tp / P - fp / N AS gap, prob, row_number() OVER (PARTITION BY model, split ORDER BY tp / P - fp / N DESC, prob DESC) AS r FROM cum),
g AS (SELECT model, split, max(P) AS P, max(N) AS N, sum(neg * (tp - pos / 2e0)) AS auc_sum, sum(pos * tp / (tp + fp)) AS ap_sum FROM cum GROUP BY model, split)
SELECT g.model, g.split, P + N AS n, P AS defaults, P / (P + N) AS default_rate,
  CASE WHEN P > 0 AND N > 0 THEN auc_sum / (P * N) END AS auc,
  CASE WHEN P > 0 AND N > 0 THEN 2 * auc_sum / (P * N) - 1 END AS gini,
  CASE WHEN P > 0 AND N > 0 THEN k.gap END AS ks, CASE WHEN P > 0 AND N > 0 THEN k.prob END AS ks_threshold,
  CASE WHEN P > 0 AND N > 0 THEN ap_sum / P END AS average_precision,
  CASE WHEN P > 0 AND N > 0 THEN ap_sum / P / (P / (P + N)) END AS lift
FROM g JOIN k ON g.model = k.model AND g.split = k.split AND k.r = 1
