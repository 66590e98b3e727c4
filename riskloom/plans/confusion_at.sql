-- Confusion counts at 0.3, 0.5 and 0.7.
WITH s AS (SELECT l.SK_ID_CURR, l.model, l.split, l.prob, a.TARGET FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob)), t AS (SELECT * FROM (VALUES (0.3e0), (0.5e0), (0.7e0)) v(threshold)),
x AS (SELECT model, split, threshold,
  count(*) FILTER (WHERE prob < threshold AND TARGET = 0) AS tn, count(*) FILTER (WHERE prob >= threshold AND TARGET = 0) AS fp,
  count(*) FILTER (WHERE prob < threshold AND TARGET = 1) AS fn, count(*) FILTER (WHERE prob >= threshold AND TARGET = 1) AS tp
  FROM s, t GROUP BY ALL)
SELECT *, tp / (tp + fp + 1e-9) AS precision, tp / (tp + fn + 1e-9) AS recall FROM x
