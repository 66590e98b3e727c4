-- Credits at other lenders per applicant.
SELECT *, BUREAU_TOTAL_AMT_DEBT / (BUREAU_TOTAL_AMT_CREDIT + 1) AS BUREAU_DEBT_TO_CREDIT_RATIO,
  BUREAU_ACTIVE_LOANS / (BUREAU_LOAN_COUNT + 1) AS BUREAU_ACTIVE_LOAN_RATIO FROM (SELECT SK_ID_CURR, count(SK_ID_BUREAU) AS BUREAU_LOAN_COUNT,
  count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS BUREAU_ACTIVE_LOANS, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS BUREAU_CLOSED_LOANS,
  avg(DAYS_CREDIT) AS BUREAU_AVG_DAYS_CREDIT, max(DAYS_CREDIT) AS BUREAU_MAX_DAYS_CREDIT, avg((CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END)) AS BUREAU_AVG_CREDIT_ENDDATE,
  coalesce(sum((CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END)), 0) AS BUREAU_TOTAL_AMT_CREDIT, avg((CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END)) AS BUREAU_AVG_AMT_CREDIT,
  coalesce(sum((CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END)), 0) AS BUREAU_TOTAL_AMT_DEBT, coalesce(sum((CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END)), 0) AS BUREAU_TOTAL_AMT_OVERDUE,
  avg(CREDIT_DAY_OVERDUE) AS BUREAU_AVG_DAYS_OVERDUE, max(CREDIT_DAY_OVERDUE) AS BUREAU_MAX_DAYS_OVERDUE,
  CAST(coalesce(sum(CNT_CREDIT_PROLONG), 0) AS BIGINT) AS BUREAU_COUNT_PROLONGED
FROM bureau GROUP BY SK_ID_CURR)
