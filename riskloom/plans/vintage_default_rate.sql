SELECT CAST(date_trunc('month', applied_at AT TIME ZONE 'UTC') AS DATE) AS cohort_month, count(*) AS applicants,
       CAST(sum(a.TARGET) AS BIGINT) AS defaults, sum(a.TARGET) / count(*) AS default_rate
FROM applications a LEFT JOIN application_dates d USING (SK_ID_CURR)
GROUP BY 1
