-- Share of defaults in the two riskiest deciles.
WITH s AS (SELECT l.SK_ID_CURR, l.model, l.split, l.prob, a.TARGET FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob)),
e AS (SELECT model, split, quantile_cont(prob, [0, 0.1e0, 0.2e0, 0.3e0, 0.4e0, 0.5e0, 0.6e0, 0.7e0, 0.8e0, 0.9e0, 1e0]) AS q FROM s GROUP BY model, split),
ok AS (SELECT * FROM e WHERE q[1] < q[2] AND q[2] < q[3] AND q[3] < q[4] AND q[4] < q[5] AND q[5] < q[6] AND q[6] < q[7] AND q[7] < q[8] AND q[8] < q[9] AND q[9] < q[10] AND q[10] < q[11])
SELECT model, split, CASE WHEN sum(TARGET) > 0 THEN 100e0 * sum(CASE WHEN prob > q[9] THEN TARGET ELSE 0 END) / sum(TARGET) END AS capture_pct, 20e0 AS random_pct
FROM s JOIN ok USING (model, split) GROUP BY model, split
