-- Transitions between days-late buckets from one instalment to the next, by product.
WITH parts AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER,
         CASE WHEN NOT isnan(DAYS_ENTRY_PAYMENT) AND NOT isnan(DAYS_INSTALMENT) THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS late
  FROM installments
  WHERE NUM_INSTALMENT_NUMBER IS NOT NULL
), instalments AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, max(late) AS late FROM parts GROUP BY ALL
), bucketed AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER,
         CASE WHEN late IS NULL THEN 'unpaid or unknown' WHEN late <= 0 THEN 'on time' WHEN late < 30 THEN '1-29'
              WHEN late < 60 THEN '30-59' WHEN late < 90 THEN '60-89' ELSE '90+' END AS bucket
  FROM instalments
), moves AS (
  SELECT SK_ID_PREV, bucket AS from_bucket, lead(bucket) OVER (PARTITION BY SK_ID_PREV ORDER BY NUM_INSTALMENT_NUMBER) AS to_bucket
  FROM bucketed
), counted AS (
  SELECT p.NAME_CONTRACT_TYPE AS product, from_bucket, to_bucket, count(*) AS transitions
  FROM moves m LEFT JOIN previous_applications p ON p.SK_ID_PREV = m.SK_ID_PREV
  WHERE to_bucket IS NOT NULL
  GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY product, from_bucket) AS roll_rate FROM counted
