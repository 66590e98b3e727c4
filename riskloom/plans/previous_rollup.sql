-- Earlier applications per applicant.
SELECT *, PREV_APPROVED_COUNT / (PREV_APPLICATION_COUNT + 1) AS PREV_APPROVAL_RATE, PREV_REFUSED_COUNT / (PREV_APPLICATION_COUNT + 1) AS PREV_REFUSAL_RATE FROM (SELECT SK_ID_CURR, count(SK_ID_PREV) AS PREV_APPLICATION_COUNT,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS PREV_APPROVED_COUNT, count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS PREV_REFUSED_COUNT,
  avg((CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)) AS PREV_AVG_AMT_CREDIT, max((CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)) AS PREV_MAX_AMT_CREDIT, avg((CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END)) AS PREV_AVG_AMT_ANNUITY,
  avg(DAYS_DECISION) AS PREV_AVG_DAYS_DECISION, avg((CASE WHEN isnan(DAYS_LAST_DUE) THEN NULL ELSE DAYS_LAST_DUE END)) AS PREV_AVG_DAYS_LAST_DUE,
  count(*) FILTER (WHERE NAME_CONTRACT_TYPE = 'Consumer loans') AS PREV_COUNT_CONSUMER_LOANS, count(*) FILTER (WHERE NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_COUNT_CASH_LOANS,
  count(*) FILTER (WHERE NAME_CONTRACT_TYPE = 'Revolving loans') AS PREV_COUNT_REVOLVING
FROM previous_applications GROUP BY SK_ID_CURR)
