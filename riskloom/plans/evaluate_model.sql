WITH s AS (
  SELECT model, split, prob, a.TARGET AS y
  FROM score_log l JOIN applications a USING (SK_ID_CURR)
  WHERE prob IS NOT NULL AND NOT isnan(prob)
), pairs AS (
  SELECT d.model, d.split, avg(CASE WHEN d.prob > n.prob THEN 1.0 WHEN d.prob = n.prob THEN 0.5 ELSE 0.0 END) AS auc
  FROM s d JOIN s n ON d.model = n.model AND d.split = n.split AND d.y = 1 AND n.y = 0
  GROUP BY 1, 2
), gaps AS (
  SELECT t.model, t.split, t.prob, avg(CASE WHEN s.y = 1 THEN CAST(s.prob >= t.prob AS INT) END)
         - avg(CASE WHEN s.y = 0 THEN CAST(s.prob >= t.prob AS INT) END) AS gap
  FROM (SELECT DISTINCT model, split, prob FROM s) t JOIN s ON s.model = t.model AND s.split = t.split
  GROUP BY 1, 2, 3
), ks AS (SELECT model, split, max(gap) AS ks FROM gaps GROUP BY 1, 2)
SELECT s.model, s.split, count(*) AS n, any_value(auc) AS auc, any_value(ks) AS ks,
       coalesce(count(*) FILTER (prob >= 0.5 AND y = 1) / nullif(count(*) FILTER (y = 1), 0), 0) AS recall,
       coalesce(count(*) FILTER (prob >= 0.5 AND y = 1) / nullif(count(*) FILTER (prob >= 0.5), 0), 0) AS precision,
       count(*) FILTER (prob < 0.5) / count(*) AS approval_rate
FROM s LEFT JOIN pairs ON pairs.model = s.model AND pairs.split = s.split LEFT JOIN ks ON ks.model = s.model AND ks.split = s.split
GROUP BY 1, 2
