-- Interpolated 99th percentile of each money column and the values above it.
WITH l AS (SELECT 'AMT_INCOME_TOTAL' AS col, (CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS v FROM applications WHERE CODE_GENDER IS DISTINCT FROM 'XNA' UNION ALL SELECT 'AMT_CREDIT' AS col, (CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS v FROM applications WHERE CODE_GENDER IS DISTINCT FROM 'XNA' UNION ALL SELECT 'AMT_ANNUITY' AS col, (CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS v FROM applications WHERE CODE_GENDER IS DISTINCT FROM 'XNA' UNION ALL SELECT 'AMT_GOODS_PRICE' AS col, (CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS v FROM applications WHERE CODE_GENDER IS DISTINCT FROM 'XNA'), q AS (SELECT col, quantile_cont(v, 0.99e0) AS cap FROM l WHERE v IS NOT NULL GROUP BY col)
SELECT c.col AS "column", q.cap, count(*) FILTER (WHERE l.v > q.cap) AS n_capped
FROM (SELECT DISTINCT col FROM l) c LEFT JOIN q ON c.col = q.col LEFT JOIN l ON l.col = c.col GROUP BY c.col, q.cap
