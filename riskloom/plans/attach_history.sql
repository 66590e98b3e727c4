-- Every applicant with the three rollups attached, 0 where none.
WITH b AS (SELECT *, BUREAU_TOTAL_AMT_DEBT / (BUREAU_TOTAL_AMT_CREDIT + 1) AS BUREAU_DEBT_TO_CREDIT_RATIO,
  BUREAU_ACTIVE_LOANS / (BUREAU_LOAN_COUNT + 1) AS BUREAU_ACTIVE_LOAN_RATIO FROM (SELECT SK_ID_CURR, count(SK_ID_BUREAU) AS BUREAU_LOAN_COUNT,
  count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS BUREAU_ACTIVE_LOANS, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS BUREAU_CLOSED_LOANS,
  avg(DAYS_CREDIT) AS BUREAU_AVG_DAYS_CREDIT, max(DAYS_CREDIT) AS BUREAU_MAX_DAYS_CREDIT, avg((CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END)) AS BUREAU_AVG_CREDIT_ENDDATE,
  coalesce(sum((CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END)), 0) AS BUREAU_TOTAL_AMT_CREDIT, avg((CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END)) AS BUREAU_AVG_AMT_CREDIT,
  coalesce(sum((CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END)), 0) AS BUREAU_TOTAL_AMT_DEBT, coalesce(sum((CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END)), 0) AS BUREAU_TOTAL_AMT_OVERDUE,
  avg(CREDIT_DAY_OVERDUE) AS BUREAU_AVG_DAYS_OVERDUE, max(CREDIT_DAY_OVERDUE) AS BUREAU_MAX_DAYS_OVERDUE,
  CAST(coalesce(sum(CNT_CREDIT_PROLONG), 0) AS BIGINT) AS BUREAU_COUNT_PROLONGED
FROM bureau GROUP BY SK_ID_CURR)), p AS (SELECT *, PREV_APPROVED_COUNT / (PREV_APPLICATION_COUNT + 1) AS PREV_APPROVAL_RATE, PREV_REFUSED_COUNT / (PREV_APPLICATION_COUNT + 1) AS PREV_REFUSAL_RATE FROM (SELECT SK_ID_CURR, count(SK_ID_PREV) AS PREV_APPLICATION_COUNT,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS PREV_APPROVED_COUNT, count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS PREV_REFUSED_COUNT,
  avg((CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)) AS PREV_AVG_AMT_CREDIT, max((CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)) AS PREV_MAX_AMT_CREDIT, avg((CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END)) AS PREV_AVG_AMT_ANNUITY,
  avg(DAYS_DECISION) AS PREV_AVG_DAYS_DECISION, avg((CASE WHEN isnan(DAYS_LAST_DUE) THEN NULL ELSE DAYS_LAST_DUE END)) AS PREV_AVG_DAYS_LAST_DUE,
  count(*) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_COUNT_CONSUMER_LOANS, count(*) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_COUNT_CASH_LOANS,
  count(*) FILTER (WHERE NAME_CONTRACT_TYPE = 'Revolving loans') AS PREV_COUNT_REVOLVING
FROM previous_applications GROUP BY SK_ID_CURR)), i AS (SELECT *, INST_COUNT_LATE_PAYMENTS / (INST_COUNT + 1) AS INST_LATE_PAYMENT_RATE FROM (SELECT SK_ID_CURR, count(SK_ID_PREV) AS INST_COUNT, avg(d) AS INST_AVG_DELAY_DAYS, max(d) AS INST_MAX_DELAY_DAYS,
  count(*) FILTER (WHERE d > 0) AS INST_COUNT_LATE_PAYMENTS, avg(sh) AS INST_AVG_SHORTFALL, max(sh) AS INST_MAX_SHORTFALL, coalesce(sum(sh), 0) AS INST_TOTAL_SHORTFALL
FROM (SELECT *, (CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END) - (CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) AS d, (CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) - (CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) AS sh FROM installments) GROUP BY SK_ID_CURR))
SELECT a.SK_ID_CURR, a.TARGET, coalesce(BUREAU_LOAN_COUNT, 0) AS BUREAU_LOAN_COUNT, coalesce(BUREAU_ACTIVE_LOANS, 0) AS BUREAU_ACTIVE_LOANS, coalesce(BUREAU_CLOSED_LOANS, 0) AS BUREAU_CLOSED_LOANS, coalesce(BUREAU_AVG_DAYS_CREDIT, 0) AS BUREAU_AVG_DAYS_CREDIT, coalesce(BUREAU_MAX_DAYS_CREDIT, 0) AS BUREAU_MAX_DAYS_CREDIT, coalesce(BUREAU_AVG_CREDIT_ENDDATE, 0) AS BUREAU_AVG_CREDIT_ENDDATE, coalesce(BUREAU_TOTAL_AMT_CREDIT, 0) AS BUREAU_TOTAL_AMT_CREDIT, coalesce(BUREAU_AVG_AMT_CREDIT, 0) AS BUREAU_AVG_AMT_CREDIT, coalesce(BUREAU_TOTAL_AMT_DEBT, 0) AS BUREAU_TOTAL_AMT_DEBT, coalesce(BUREAU_TOTAL_AMT_OVERDUE, 0) AS BUREAU_TOTAL_AMT_OVERDUE, coalesce(BUREAU_AVG_DAYS_OVERDUE, 0) AS BUREAU_AVG_DAYS_OVERDUE, coalesce(BUREAU_MAX_DAYS_OVERDUE, 0) AS BUREAU_MAX_DAYS_OVERDUE, coalesce(BUREAU_COUNT_PROLONGED, 0) AS BUREAU_COUNT_PROLONGED, coalesce(BUREAU_DEBT_TO_CREDIT_RATIO, 0) AS BUREAU_DEBT_TO_CREDIT_RATIO, coalesce(BUREAU_ACTIVE_LOAN_RATIO, 0) AS BUREAU_ACTIVE_LOAN_RATIO, coalesce(PREV_APPLICATION_COUNT, 0) AS PREV_APPLICATION_COUNT, coalesce(PREV_APPROVED_COUNT, 0) AS PREV_APPROVED_COUNT, coalesce(PREV_REFUSED_COUNT, 0) AS PREV_REFUSED_COUNT, coalesce(PREV_AVG_AMT_CREDIT, 0) AS PREV_AVG_AMT_CREDIT, coalesce(PREV_MAX_AMT_CREDIT, 0) AS PREV_MAX_AMT_CREDIT, coalesce(PREV_AVG_AMT_ANNUITY, 0) AS PREV_AVG_AMT_ANNUITY, coalesce(PREV_AVG_DAYS_DECISION, 0) AS PREV_AVG_DAYS_DECISION, coalesce(PREV_AVG_DAYS_LAST_DUE, 0) AS PREV_AVG_DAYS_LAST_DUE, coalesce(PREV_COUNT_CONSUMER_LOANS, 0) AS PREV_COUNT_CONSUMER_LOANS, coalesce(PREV_COUNT_CASH_LOANS, 0) AS PREV_COUNT_CASH_LOANS, coalesce(PREV_COUNT_REVOLVING, 0) AS PREV_COUNT_REVOLVING, coalesce(PREV_APPROVAL_RATE, 0) AS PREV_APPROVAL_RATE, coalesce(PREV_REFUSAL_RATE, 0) AS PREV_REFUSAL_RATE, coalesce(INST_COUNT, 0) AS INST_COUNT, coalesce(INST_AVG_DELAY_DAYS, 0) AS INST_AVG_DELAY_DAYS, coalesce(INST_MAX_DELAY_DAYS, 0) AS INST_MAX_DELAY_DAYS, coalesce(INST_COUNT_LATE_PAYMENTS, 0) AS INST_COUNT_LATE_PAYMENTS, coalesce(INST_AVG_SHORTFALL, 0) AS INST_AVG_SHORTFALL, coalesce(INST_MAX_SHORTFALL, 0) AS INST_MAX_SHORTFALL, coalesce(INST_TOTAL_SHORTFALL, 0) AS INST_TOTAL_SHORTFALL, coalesce(INST_LATE_PAYMENT_RATE, 0) AS INST_LATE_PAYMENT_RATE
FROM applications a LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR) LEFT JOIN i USING (SK_ID_CURR)
