-- Right-closed age bands.
SELECT SK_ID_CURR, abs(DAYS_BIRTH) / 365e0 AS AGE_YEARS, (CASE WHEN abs(DAYS_BIRTH) / 365e0 > 0 AND abs(DAYS_BIRTH) / 365e0 <= 27 THEN 0e0 WHEN abs(DAYS_BIRTH) / 365e0 > 27 AND abs(DAYS_BIRTH) / 365e0 <= 35 THEN 1e0 WHEN abs(DAYS_BIRTH) / 365e0 > 35 AND abs(DAYS_BIRTH) / 365e0 <= 45 THEN 2e0 WHEN abs(DAYS_BIRTH) / 365e0 > 45 AND abs(DAYS_BIRTH) / 365e0 <= 55 THEN 3e0 WHEN abs(DAYS_BIRTH) / 365e0 > 55 AND abs(DAYS_BIRTH) / 365e0 <= 100 THEN 4e0 END) AS AGE_GROUP FROM applications
