-- Training-side class weights under the exact stratified split.
WITH p AS (SELECT TARGET FROM applications WHERE CODE_GENDER IS DISTINCT FROM 'XNA'),
c AS (SELECT TARGET, count(*) AS nc FROM p GROUP BY TARGET),
t AS (SELECT CAST(ceil(0.2e0 * (SELECT count(*) FROM p) - 1e-9) AS BIGINT) AS total),
b AS (SELECT TARGET, nc, CAST(floor(0.2e0 * nc + 1e-9) AS BIGINT) AS base, 0.2e0 * nc - floor(0.2e0 * nc + 1e-9) AS rem FROM c),
o AS (SELECT *, row_number() OVER (ORDER BY rem DESC, nc DESC, TARGET) AS rk FROM b),
q AS (SELECT TARGET, nc - base - CASE WHEN rk <= (SELECT total FROM t) - (SELECT sum(base) FROM b) THEN 1 ELSE 0 END AS n_train FROM o)
SELECT TARGET, CAST(n_train AS BIGINT) AS n_train, (SELECT sum(n_train) FROM q) / (2e0 * n_train) AS balanced_weight,
  CASE WHEN TARGET = 1 THEN (SELECT sum(n_train) FROM q WHERE TARGET = 0) / n_train ELSE 1e0 END AS scale_pos_weight FROM q
