-- Scoring-time features of new applicants with every missing or non-finite value as 0.
WITH v AS (SELECT SK_ID_CURR, (CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS x FROM new_applications UNION ALL SELECT SK_ID_CURR, (CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) FROM new_applications UNION ALL SELECT SK_ID_CURR, (CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) FROM new_applications),
st AS (SELECT SK_ID_CURR, avg(x) AS m, stddev_samp(x) AS sd FROM v GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, (CASE WHEN (abs(a.DAYS_BIRTH) / 365e0) IS NULL OR isnan(abs(a.DAYS_BIRTH) / 365e0) OR isinf(abs(a.DAYS_BIRTH) / 365e0) THEN 0e0 ELSE (abs(a.DAYS_BIRTH) / 365e0) END) AS AGE_YEARS, (CASE WHEN (abs(CASE WHEN a.DAYS_EMPLOYED = 365243 THEN NULL ELSE a.DAYS_EMPLOYED END) / 365e0) IS NULL OR isnan(abs(CASE WHEN a.DAYS_EMPLOYED = 365243 THEN NULL ELSE a.DAYS_EMPLOYED END) / 365e0) OR isinf(abs(CASE WHEN a.DAYS_EMPLOYED = 365243 THEN NULL ELSE a.DAYS_EMPLOYED END) / 365e0) THEN 0e0 ELSE (abs(CASE WHEN a.DAYS_EMPLOYED = 365243 THEN NULL ELSE a.DAYS_EMPLOYED END) / 365e0) END) AS YEARS_EMPLOYED,
  (CASE WHEN ((CASE WHEN (CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_CREDIT) THEN NULL ELSE a.AMT_CREDIT END) / ((CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1) END)) IS NULL OR isnan((CASE WHEN (CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_CREDIT) THEN NULL ELSE a.AMT_CREDIT END) / ((CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1) END)) OR isinf((CASE WHEN (CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_CREDIT) THEN NULL ELSE a.AMT_CREDIT END) / ((CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1) END)) THEN 0e0 ELSE ((CASE WHEN (CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_CREDIT) THEN NULL ELSE a.AMT_CREDIT END) / ((CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1) END)) END) AS CREDIT_TO_INCOME_RATIO,
  (CASE WHEN ((CASE WHEN (CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_ANNUITY) THEN NULL ELSE a.AMT_ANNUITY END) / ((CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1) END)) IS NULL OR isnan((CASE WHEN (CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_ANNUITY) THEN NULL ELSE a.AMT_ANNUITY END) / ((CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1) END)) OR isinf((CASE WHEN (CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_ANNUITY) THEN NULL ELSE a.AMT_ANNUITY END) / ((CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1) END)) THEN 0e0 ELSE ((CASE WHEN (CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_ANNUITY) THEN NULL ELSE a.AMT_ANNUITY END) / ((CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) + 1) END)) END) AS ANNUITY_TO_INCOME_RATIO,
  (CASE WHEN ((CASE WHEN (CASE WHEN isnan(a.CNT_FAM_MEMBERS) THEN NULL ELSE a.CNT_FAM_MEMBERS END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) / ((CASE WHEN isnan(a.CNT_FAM_MEMBERS) THEN NULL ELSE a.CNT_FAM_MEMBERS END) + 1) END)) IS NULL OR isnan((CASE WHEN (CASE WHEN isnan(a.CNT_FAM_MEMBERS) THEN NULL ELSE a.CNT_FAM_MEMBERS END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) / ((CASE WHEN isnan(a.CNT_FAM_MEMBERS) THEN NULL ELSE a.CNT_FAM_MEMBERS END) + 1) END)) OR isinf((CASE WHEN (CASE WHEN isnan(a.CNT_FAM_MEMBERS) THEN NULL ELSE a.CNT_FAM_MEMBERS END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) / ((CASE WHEN isnan(a.CNT_FAM_MEMBERS) THEN NULL ELSE a.CNT_FAM_MEMBERS END) + 1) END)) THEN 0e0 ELSE ((CASE WHEN (CASE WHEN isnan(a.CNT_FAM_MEMBERS) THEN NULL ELSE a.CNT_FAM_MEMBERS END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END) / ((CASE WHEN isnan(a.CNT_FAM_MEMBERS) THEN NULL ELSE a.CNT_FAM_MEMBERS END) + 1) END)) END) AS INCOME_PER_PERSON,
  (CASE WHEN ((CASE WHEN abs(a.DAYS_BIRTH) / 365e0 + 1 = 0 THEN NULL ELSE abs(CASE WHEN a.DAYS_EMPLOYED = 365243 THEN NULL ELSE a.DAYS_EMPLOYED END) / 365e0 / (abs(a.DAYS_BIRTH) / 365e0 + 1) END)) IS NULL OR isnan((CASE WHEN abs(a.DAYS_BIRTH) / 365e0 + 1 = 0 THEN NULL ELSE abs(CASE WHEN a.DAYS_EMPLOYED = 365243 THEN NULL ELSE a.DAYS_EMPLOYED END) / 365e0 / (abs(a.DAYS_BIRTH) / 365e0 + 1) END)) OR isinf((CASE WHEN abs(a.DAYS_BIRTH) / 365e0 + 1 = 0 THEN NULL ELSE abs(CASE WHEN a.DAYS_EMPLOYED = 365243 THEN NULL ELSE a.DAYS_EMPLOYED END) / 365e0 / (abs(a.DAYS_BIRTH) / 365e0 + 1) END)) THEN 0e0 ELSE ((CASE WHEN abs(a.DAYS_BIRTH) / 365e0 + 1 = 0 THEN NULL ELSE abs(CASE WHEN a.DAYS_EMPLOYED = 365243 THEN NULL ELSE a.DAYS_EMPLOYED END) / 365e0 / (abs(a.DAYS_BIRTH) / 365e0 + 1) END)) END) AS EMPLOYED_TO_AGE_RATIO,
  (CASE WHEN ((CASE WHEN (CASE WHEN isnan(a.AMT_GOODS_PRICE) THEN NULL ELSE a.AMT_GOODS_PRICE END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_CREDIT) THEN NULL ELSE a.AMT_CREDIT END) / ((CASE WHEN isnan(a.AMT_GOODS_PRICE) THEN NULL ELSE a.AMT_GOODS_PRICE END) + 1) END)) IS NULL OR isnan((CASE WHEN (CASE WHEN isnan(a.AMT_GOODS_PRICE) THEN NULL ELSE a.AMT_GOODS_PRICE END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_CREDIT) THEN NULL ELSE a.AMT_CREDIT END) / ((CASE WHEN isnan(a.AMT_GOODS_PRICE) THEN NULL ELSE a.AMT_GOODS_PRICE END) + 1) END)) OR isinf((CASE WHEN (CASE WHEN isnan(a.AMT_GOODS_PRICE) THEN NULL ELSE a.AMT_GOODS_PRICE END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_CREDIT) THEN NULL ELSE a.AMT_CREDIT END) / ((CASE WHEN isnan(a.AMT_GOODS_PRICE) THEN NULL ELSE a.AMT_GOODS_PRICE END) + 1) END)) THEN 0e0 ELSE ((CASE WHEN (CASE WHEN isnan(a.AMT_GOODS_PRICE) THEN NULL ELSE a.AMT_GOODS_PRICE END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(a.AMT_CREDIT) THEN NULL ELSE a.AMT_CREDIT END) / ((CASE WHEN isnan(a.AMT_GOODS_PRICE) THEN NULL ELSE a.AMT_GOODS_PRICE END) + 1) END)) END) AS CREDIT_TO_GOODS_RATIO,
  (CASE WHEN (st.m) IS NULL OR isnan(st.m) OR isinf(st.m) THEN 0e0 ELSE (st.m) END) AS EXT_SOURCE_MEAN, (CASE WHEN (st.sd) IS NULL OR isnan(st.sd) OR isinf(st.sd) THEN 0e0 ELSE (st.sd) END) AS EXT_SOURCE_STD
FROM new_applications a JOIN st USING (SK_ID_CURR)
