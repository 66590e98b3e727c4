-- Approval rates and wrong decisions by gender, family status and age band, per model and sample.
WITH scored AS (
  SELECT s.model, s.split, s.prob < 0.5 AS approved, a.TARGET AS bad, a.CODE_GENDER, a.NAME_FAMILY_STATUS, abs(a.DAYS_BIRTH) / 365.0 AS age
  FROM score_log s JOIN applications a USING (SK_ID_CURR)
  WHERE s.prob IS NOT NULL AND NOT isnan(s.prob)
), leveled AS (
  SELECT model, split, approved, bad, 'CODE_GENDER' AS attribute, CODE_GENDER AS level FROM scored
  UNION ALL SELECT model, split, approved, bad, 'NAME_FAMILY_STATUS', NAME_FAMILY_STATUS FROM scored
  UNION ALL SELECT model, split, approved, bad, 'AGE_GROUP',
    CASE WHEN age > 0 AND age <= 27 THEN '0' WHEN age > 27 AND age <= 35 THEN '1' WHEN age > 35 AND age <= 45 THEN '2'
         WHEN age > 45 AND age <= 55 THEN '3' WHEN age > 55 AND age <= 100 THEN '4' END FROM scored
), counted AS (
  SELECT model, split, attribute, level, count(*) AS applicants, avg(bad) AS default_rate, count(*) FILTER (approved) AS n_approved,
         avg((NOT approved)::INT) FILTER (bad = 0) AS good_rejected_rate, avg(approved::INT) FILTER (bad = 1) AS bad_approved_rate
  FROM leveled GROUP BY ALL
), totals AS (
  SELECT *, sum(applicants) OVER s - applicants AS other_applicants, sum(n_approved) OVER s - n_approved AS other_approved
  FROM counted WINDOW s AS (PARTITION BY model, split, attribute)
)
SELECT model, split, attribute, level, applicants, default_rate, n_approved / applicants AS approval_rate, good_rejected_rate, bad_approved_rate,
       CASE WHEN other_applicants > 0 AND other_approved > 0 THEN (n_approved / applicants) / (other_approved / other_applicants) END AS relative_approval
FROM totals
