-- Days late and amount short per instalment row.
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, (CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END) - (CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) AS PAYMENT_DELAY_DAYS,
  (CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) - (CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) AS PAYMENT_SHORTFALL FROM installments
