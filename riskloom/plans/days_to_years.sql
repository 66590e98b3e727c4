-- Day offsets as years.
SELECT SK_ID_CURR, abs(DAYS_BIRTH) / 365e0 AS AGE_YEARS,
  abs(CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) / 365e0 AS YEARS_EMPLOYED,
  abs((CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END)) / 365e0 AS YEARS_REGISTRATION, abs(DAYS_ID_PUBLISH) / 365e0 AS YEARS_ID_PUBLISH
FROM applications
