-- Largest TPR - FPR over distinct scores, highest score on ties.
WITH s AS (SELECT l.SK_ID_CURR, l.model, l.split, l.prob, a.TARGET FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob)), c AS (SELECT model, split, prob, CAST(sum(TARGET) AS BIGINT) pos, CAST(count(*) - sum(TARGET) AS BIGINT) neg FROM s GROUP BY model, split, prob),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model, split) AS P, sum(neg) OVER (PARTITION BY model, split) AS N FROM c WINDOW w AS (PARTITION BY model, split ORDER BY prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT model, split, tp / P - fp / N AS gap, prob, P, N, row_number() OVER (PARTITION BY model, split ORDER BY tp / P - fp / N DESC, prob DESC) AS r FROM cum)
SELECT model, split, CASE WHEN P > 0 AND N > 0 THEN gap END AS ks, CASE WHEN P > 0 AND N > 0 THEN prob END AS threshold FROM k WHERE r = 1
