-- Coverage and repeats of the history tables.
SELECT 'bureau' AS table_name, (SELECT count(*) FROM bureau) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT SK_ID_CURR FROM applications) WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM bureau)) AS applicants_without_rows,
  (SELECT count(*) FROM bureau WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applications UNION SELECT SK_ID_CURR FROM new_applications)) AS orphan_rows,
  (SELECT count(*) FROM bureau) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)) AS repeated_rows,
  CAST(NULL AS BIGINT) AS unknown_loan_rows
UNION ALL
SELECT 'previous_applications' AS table_name, (SELECT count(*) FROM previous_applications) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT SK_ID_CURR FROM applications) WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM previous_applications)) AS applicants_without_rows,
  (SELECT count(*) FROM previous_applications WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applications UNION SELECT SK_ID_CURR FROM new_applications)) AS orphan_rows,
  (SELECT count(*) FROM previous_applications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_applications)) AS repeated_rows,
  CAST(NULL AS BIGINT) AS unknown_loan_rows
UNION ALL
SELECT 'installments' AS table_name, (SELECT count(*) FROM installments) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT SK_ID_CURR FROM applications) WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM installments)) AS applicants_without_rows,
  (SELECT count(*) FROM installments WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applications UNION SELECT SK_ID_CURR FROM new_applications)) AS orphan_rows,
  (SELECT count(*) FROM installments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installments)) AS repeated_rows,
  (SELECT count(*) FROM installments WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_applications)) AS unknown_loan_rows
