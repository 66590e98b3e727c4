-- Approve-everyone against the model at 0.50.
WITH s AS (SELECT l.SK_ID_CURR, l.model, l.split, l.prob, a.TARGET FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob)),
x AS (SELECT model, split,
  count(*) FILTER (WHERE prob < 0.5e0 AND TARGET = 0) AS tn, count(*) FILTER (WHERE prob >= 0.5e0 AND TARGET = 0) AS fp,
  count(*) FILTER (WHERE prob < 0.5e0 AND TARGET = 1) AS fn, count(*) FILTER (WHERE prob >= 0.5e0 AND TARGET = 1) AS tp
  FROM s GROUP BY model, split)
SELECT model, split,
  (tn + fp) * 500000e0 * 0.12e0 * 3 - (fn + tp) * 500000e0 * 0.6e0 AS approve_all_net,
  tn * 500000e0 * 0.12e0 * 3 - fn * 500000e0 * 0.6e0 - fp * 500000e0 * 0.12e0 / 12 AS model_net,
  tp * 500000e0 * 0.6e0 AS losses_avoided, fp * 500000e0 * 0.12e0 / 12 AS opportunity_cost,
  tp * 500000e0 * 0.6e0 - fp * 500000e0 * 0.12e0 / 12 AS value_of_model,
  (tn * 500000e0 * 0.12e0 * 3 - fn * 500000e0 * 0.6e0 - fp * 500000e0 * 0.12e0 / 12) - ((tn + fp) * 500000e0 * 0.12e0 * 3 - (fn + tp) * 500000e0 * 0.6e0) AS net_difference
FROM x
