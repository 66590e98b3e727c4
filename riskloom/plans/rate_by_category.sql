-- Default rate of the eight riskiest levels of each category column.
WITH l AS (SELECT 'NAME_CONTRACT_TYPE' AS col, NAME_CONTRACT_TYPE AS level, TARGET FROM applications UNION ALL SELECT 'CODE_GENDER' AS col, CODE_GENDER AS level, TARGET FROM applications UNION ALL SELECT 'FLAG_OWN_CAR' AS col, FLAG_OWN_CAR AS level, TARGET FROM applications UNION ALL SELECT 'FLAG_OWN_REALTY' AS col, FLAG_OWN_REALTY AS level, TARGET FROM applications UNION ALL SELECT 'NAME_INCOME_TYPE' AS col, NAME_INCOME_TYPE AS level, TARGET FROM applications UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS col, NAME_EDUCATION_TYPE AS level, TARGET FROM applications UNION ALL SELECT 'NAME_FAMILY_STATUS' AS col, NAME_FAMILY_STATUS AS level, TARGET FROM applications UNION ALL SELECT 'NAME_HOUSING_TYPE' AS col, NAME_HOUSING_TYPE AS level, TARGET FROM applications), g AS (SELECT col, level, count(*) AS n, avg(TARGET) AS default_rate FROM l WHERE level IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY col ORDER BY default_rate DESC, level) AS rk FROM g)
SELECT col AS "column", level, n, default_rate FROM r WHERE rk <= 8
