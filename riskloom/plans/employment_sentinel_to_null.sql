-- Days employed with the 365243 marker as missing.
SELECT SK_ID_CURR, CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END AS DAYS_EMPLOYED,
  CASE WHEN DAYS_EMPLOYED IS NULL OR DAYS_EMPLOYED = 365243 THEN 1 ELSE 0 END AS employment_missing FROM applications
