-- Lending outcome at cut-off 0.50.
WITH s AS (SELECT l.SK_ID_CURR, l.model, l.split, l.prob, a.TARGET FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob)),
x AS (SELECT model, split,
  count(*) FILTER (WHERE prob < 0.5e0 AND TARGET = 0) AS tn, count(*) FILTER (WHERE prob >= 0.5e0 AND TARGET = 0) AS fp,
  count(*) FILTER (WHERE prob < 0.5e0 AND TARGET = 1) AS fn, count(*) FILTER (WHERE prob >= 0.5e0 AND TARGET = 1) AS tp
  FROM s GROUP BY model, split)
SELECT model, split, tn + fn AS approved, tp + fp AS rejected, CASE WHEN tn + fn > 0 THEN fn / (tn + fn) END AS bad_rate_approved,
  tn * 500000e0 * 0.12e0 * 3 AS revenue, fn * 500000e0 * 0.6e0 AS default_loss, fp * 500000e0 * 0.12e0 / 12 AS opportunity_cost,
  tn * 500000e0 * 0.12e0 * 3 - fn * 500000e0 * 0.6e0 - fp * 500000e0 * 0.12e0 / 12 AS net
FROM x
