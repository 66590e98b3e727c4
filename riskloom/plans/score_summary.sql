-- Score range and mean beside the default rate.
WITH s AS (SELECT l.SK_ID_CURR, l.model, l.split, l.prob, a.TARGET FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob))
SELECT model, split, count(*) AS n, min(prob) AS min_prob, max(prob) AS max_prob, avg(prob) AS mean_prob, avg(TARGET) AS default_rate FROM s GROUP BY model, split
