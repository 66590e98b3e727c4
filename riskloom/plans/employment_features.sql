-- Employed share of life and the age work started.
SELECT SK_ID_CURR, abs(DAYS_BIRTH) / 365e0 AS AGE_YEARS, abs(CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) / 365e0 AS YEARS_EMPLOYED, (CASE WHEN abs(DAYS_BIRTH) / 365e0 + 1 = 0 THEN NULL ELSE abs(CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) / 365e0 / (abs(DAYS_BIRTH) / 365e0 + 1) END) AS EMPLOYED_TO_AGE_RATIO, abs(DAYS_BIRTH) / 365e0 - abs(CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) / 365e0 AS AGE_STARTED_WORKING
FROM applications
