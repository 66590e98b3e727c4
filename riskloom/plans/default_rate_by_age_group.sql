-- Default rate and late-instalment share per age band.
WITH a AS (SELECT SK_ID_CURR, TARGET, (CASE WHEN abs(DAYS_BIRTH) / 365e0 > 0 AND abs(DAYS_BIRTH) / 365e0 <= 27 THEN 0e0 WHEN abs(DAYS_BIRTH) / 365e0 > 27 AND abs(DAYS_BIRTH) / 365e0 <= 35 THEN 1e0 WHEN abs(DAYS_BIRTH) / 365e0 > 35 AND abs(DAYS_BIRTH) / 365e0 <= 45 THEN 2e0 WHEN abs(DAYS_BIRTH) / 365e0 > 45 AND abs(DAYS_BIRTH) / 365e0 <= 55 THEN 3e0 WHEN abs(DAYS_BIRTH) / 365e0 > 55 AND abs(DAYS_BIRTH) / 365e0 <= 100 THEN 4e0 END) AS AGE_GROUP FROM applications WHERE CODE_GENDER IS DISTINCT FROM 'XNA'),
i AS (SELECT SK_ID_CURR, count(*) AS r, count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0) AS l FROM installments GROUP BY SK_ID_CURR)
SELECT AGE_GROUP, count(*) AS applicants, CAST(sum(TARGET) AS BIGINT) AS defaults, sum(TARGET) / count(*) AS default_rate,
  CAST(coalesce(sum(r), 0) AS BIGINT) AS payment_rows, CAST(coalesce(sum(l), 0) AS BIGINT) AS late_payments,
  CASE WHEN coalesce(sum(r), 0) > 0 THEN sum(l) / sum(r) END AS late_share
FROM a LEFT JOIN i USING (SK_ID_CURR) GROUP BY AGE_GROUP
