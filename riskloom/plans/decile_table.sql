-- Gains table at interpolated decile edges; decile 1 is the riskiest.
WITH s AS (SELECT l.SK_ID_CURR, l.model, l.split, l.prob, a.TARGET FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob)),
e AS (SELECT model, split, quantile_cont(prob, [0, 0.1e0, 0.2e0, 0.3e0, 0.4e0, 0.5e0, 0.6e0, 0.7e0, 0.8e0, 0.9e0, 1e0]) AS q FROM s GROUP BY model, split),
ok AS (SELECT * FROM e WHERE q[1] < q[2] AND q[2] < q[3] AND q[3] < q[4] AND q[4] < q[5] AND q[5] < q[6] AND q[6] < q[7] AND q[7] < q[8] AND q[8] < q[9] AND q[9] < q[10] AND q[10] < q[11]),
b AS (SELECT s.*, 11 - (1 + (prob > q[2])::INT + (prob > q[3])::INT + (prob > q[4])::INT + (prob > q[5])::INT + (prob > q[6])::INT + (prob > q[7])::INT + (prob > q[8])::INT + (prob > q[9])::INT + (prob > q[10])::INT) AS decile
      FROM s JOIN ok USING (model, split)),
a AS (SELECT model, split, decile, count(*) AS total, CAST(sum(TARGET) AS BIGINT) AS defaults, min(prob) AS min_prob, max(prob) AS max_prob FROM b GROUP BY ALL)
SELECT model, split, CAST(decile AS INTEGER) AS decile, total, defaults, min_prob, max_prob, defaults / total AS default_rate,
  CAST(sum(defaults) OVER (PARTITION BY model, split ORDER BY decile) AS BIGINT) AS cum_defaults,
  CASE WHEN sum(defaults) OVER (PARTITION BY model, split) > 0 THEN 100e0 * sum(defaults) OVER (PARTITION BY model, split ORDER BY decile) / sum(defaults) OVER (PARTITION BY model, split) END AS cum_default_pct
FROM a
