-- Credit and annuity burden ratios a / (b + 1).
SELECT SK_ID_CURR, (CASE WHEN (CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) / ((CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) + 1) END) AS CREDIT_TO_INCOME_RATIO, (CASE WHEN (CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) / ((CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) + 1) END) AS ANNUITY_TO_INCOME_RATIO,
  (CASE WHEN (CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) / ((CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) + 1) END) AS CREDIT_TO_GOODS_RATIO, (CASE WHEN (CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) / ((CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) + 1) END) AS ANNUITY_TO_CREDIT_RATIO, (CASE WHEN (CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) / ((CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) + 1) END) AS INCOME_PER_PERSON
FROM applications
