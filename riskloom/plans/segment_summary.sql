-- Size, defaults and shares of each tier; every tier present.
WITH s AS (SELECT l.SK_ID_CURR, l.model, l.split, l.prob, a.TARGET FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob)),
g AS (SELECT model, split, count(*) AS rows_, sum(TARGET) AS defs FROM s GROUP BY model, split),
tiers AS (SELECT * FROM (VALUES ('LOW', 'Auto approve'), ('MEDIUM', 'Conditional approve'), ('HIGH', 'Reject')) v(segment, action)),
a AS (SELECT model, split, CASE WHEN prob < 0.15e0 THEN 'LOW' WHEN prob < 0.35e0 THEN 'MEDIUM' ELSE 'HIGH' END AS segment,
  count(*) AS cnt, CAST(sum(TARGET) AS BIGINT) AS defaults FROM s GROUP BY ALL)
SELECT g.model, g.split, tiers.segment, a.cnt AS count, a.defaults, a.defaults / a.cnt AS default_rate,
  100e0 * a.cnt / g.rows_ AS pct_portfolio, CASE WHEN g.defs > 0 THEN 100e0 * a.defaults / g.defs END AS pct_defaults, tiers.action
FROM g CROSS JOIN tiers LEFT JOIN a ON a.model = g.model AND a.split = g.split AND a.segment = tiers.segment
