-- AUC from average ranks (Mann-Whitney), ties counting one half.
WITH s AS (SELECT l.SK_ID_CURR, l.model, l.split, l.prob, a.TARGET FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob)),
r AS (SELECT model, split, TARGET, (rank() OVER w + count(*) OVER (PARTITION BY model, split, prob) - 1 + rank() OVER w) / 2e0 AS avg_rank
      FROM s WINDOW w AS (PARTITION BY model, split ORDER BY prob)),
g AS (SELECT model, split, sum(CASE WHEN TARGET = 1 THEN avg_rank END) AS rsum, count(*) FILTER (WHERE TARGET = 1) AS P, count(*) FILTER (WHERE TARGET = 0) AS N FROM r GROUP BY model, split)
SELECT model, split, CASE WHEN P > 0 AND N > 0 THEN (rsum - P * (P + 1) / 2e0) / (P * N) END AS auc,
  CASE WHEN P > 0 AND N > 0 THEN 2 * (rsum - P * (P + 1) / 2e0) / (P * N) - 1 END AS gini FROM g
