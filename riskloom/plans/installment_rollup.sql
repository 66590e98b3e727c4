-- Repayment behaviour per applicant.
SELECT *, INST_COUNT_LATE_PAYMENTS / (INST_COUNT + 1) AS INST_LATE_PAYMENT_RATE FROM (SELECT SK_ID_CURR, count(SK_ID_PREV) AS INST_COUNT, avg(d) AS INST_AVG_DELAY_DAYS, max(d) AS INST_MAX_DELAY_DAYS,
  count(*) FILTER (WHERE d > 0) AS INST_COUNT_LATE_PAYMENTS, avg(sh) AS INST_AVG_SHORTFALL, max(sh) AS INST_MAX_SHORTFALL, coalesce(sum(sh), 0) AS INST_TOTAL_SHORTFALL
FROM (SELECT *, (CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END) - (CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) AS d, (CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) - (CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) AS sh FROM installments) GROUP BY SK_ID_CURR)
