-- Count, mean, sample std, extremes and interpolated quartiles per column.
WITH l AS (SELECT 'AMT_INCOME_TOTAL' AS col, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS v FROM applications UNION ALL SELECT 'AMT_CREDIT' AS col, CAST(AMT_CREDIT AS DOUBLE) AS v FROM applications UNION ALL SELECT 'AMT_ANNUITY' AS col, CAST(AMT_ANNUITY AS DOUBLE) AS v FROM applications UNION ALL SELECT 'AMT_GOODS_PRICE' AS col, CAST(AMT_GOODS_PRICE AS DOUBLE) AS v FROM applications UNION ALL SELECT 'DAYS_BIRTH' AS col, CAST(DAYS_BIRTH AS DOUBLE) AS v FROM applications UNION ALL SELECT 'DAYS_EMPLOYED' AS col, CAST(DAYS_EMPLOYED AS DOUBLE) AS v FROM applications UNION ALL SELECT 'DAYS_REGISTRATION' AS col, CAST(DAYS_REGISTRATION AS DOUBLE) AS v FROM applications UNION ALL SELECT 'DAYS_ID_PUBLISH' AS col, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS v FROM applications UNION ALL SELECT 'CNT_FAM_MEMBERS' AS col, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS v FROM applications UNION ALL SELECT 'CNT_CHILDREN' AS col, CAST(CNT_CHILDREN AS DOUBLE) AS v FROM applications), k AS (SELECT * FROM l WHERE v IS NOT NULL AND NOT isnan(v))
SELECT c.col AS "column", count(k.v) AS count, avg(k.v) AS mean, stddev_samp(k.v) AS std, min(k.v) AS min,
  quantile_cont(k.v, 0.25e0) AS p25, quantile_cont(k.v, 0.5e0) AS p50, quantile_cont(k.v, 0.75e0) AS p75, max(k.v) AS max
FROM (SELECT DISTINCT col FROM l) c LEFT JOIN k ON c.col = k.col GROUP BY c.col
