-- Confusion counts and loss at cut-offs k/100, k = 1..98, counted directly per cut-off.
WITH s AS (SELECT l.SK_ID_CURR, l.model, l.split, l.prob, a.TARGET FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob)),
t AS (SELECT k / 100e0 AS threshold FROM range(1, 99) r(k)),
x AS (SELECT model, split, threshold,
  count(*) FILTER (WHERE prob < threshold AND TARGET = 0) AS tn,
  count(*) FILTER (WHERE prob >= threshold AND TARGET = 0) AS fp,
  count(*) FILTER (WHERE prob < threshold AND TARGET = 1) AS fn,
  count(*) FILTER (WHERE prob >= threshold AND TARGET = 1) AS tp,
  count(*) AS n
  FROM s, t GROUP BY model, split, threshold)
SELECT model, split, threshold, tn, fp, fn, tp, CAST(fn * 500000 + fp * 15000 AS BIGINT) AS total_loss,
  (tn + fn) / n AS approval_rate,
  CASE WHEN tp + fn = 0 THEN 0e0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tp + fp = 0 THEN 0e0 ELSE tp / (tp + fp) END AS precision
FROM x
