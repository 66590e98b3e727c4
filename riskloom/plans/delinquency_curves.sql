WITH rows AS (
  SELECT i.SK_ID_PREV, NAME_CONTRACT_TYPE AS product, NUM_INSTALMENT_NUMBER AS m,
         coalesce(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 AND NOT isnan(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT), false) AS late
  FROM installments i LEFT JOIN previous_applications p USING (SK_ID_PREV)
  WHERE NUM_INSTALMENT_NUMBER IS NOT NULL
), loans AS (
  SELECT SK_ID_PREV, product, max(m) AS last, min(CASE WHEN late THEN m END) AS first_late FROM rows GROUP BY 1, 2
)
SELECT g.product, CAST(g.m AS BIGINT) AS instalment_number, count(*) AS loans, count(*) FILTER (first_late <= g.m) AS late_loans,
       count(*) FILTER (first_late <= g.m) / count(*) AS late_share
FROM (SELECT DISTINCT product, m FROM rows) g JOIN loans l ON l.product IS NOT DISTINCT FROM g.product AND l.last >= g.m
GROUP BY 1, 2
