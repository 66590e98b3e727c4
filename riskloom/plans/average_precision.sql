-- Step sum of recall increments times precision.
WITH s AS (SELECT l.SK_ID_CURR, l.model, l.split, l.prob, a.TARGET FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob)), c AS (SELECT model, split, prob, CAST(sum(TARGET) AS BIGINT) pos, CAST(count(*) - sum(TARGET) AS BIGINT) neg FROM s GROUP BY model, split, prob),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model, split) AS P, sum(neg) OVER (PARTITION BY model, split) AS N FROM c WINDOW w AS (PARTITION BY model, split ORDER BY prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model, split, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos / max_p * tp / (tp + fp)) END AS average_precision,
  max(P) / (max(P) + max(N)) AS base_rate,
  CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos / max_p * tp / (tp + fp)) / (max(P) / (max(P) + max(N))) END AS lift
FROM (SELECT *, CASE WHEN P > 0 THEN P END AS max_p FROM cum) GROUP BY model, split
