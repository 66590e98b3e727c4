-- Sizes of the exact stratified split: per class floor(0.2 n_c), plus one for the largest remainders, up to ceil(0.2 n).
WITH p AS (SELECT TARGET FROM applications WHERE CODE_GENDER IS DISTINCT FROM 'XNA'),
c AS (SELECT TARGET, count(*) AS nc FROM p GROUP BY TARGET),
t AS (SELECT CAST(ceil(0.2e0 * (SELECT count(*) FROM p) - 1e-9) AS BIGINT) AS total),
b AS (SELECT TARGET, nc, CAST(floor(0.2e0 * nc + 1e-9) AS BIGINT) AS base, 0.2e0 * nc - floor(0.2e0 * nc + 1e-9) AS rem FROM c),
o AS (SELECT *, row_number() OVER (ORDER BY rem DESC, nc DESC, TARGET) AS rk FROM b),
q AS (SELECT TARGET, nc, base + CASE WHEN rk <= (SELECT total FROM t) - (SELECT sum(base) FROM b) THEN 1 ELSE 0 END AS test_n FROM o)
SELECT 'test' AS split, CAST(sum(test_n) AS BIGINT) AS n, CAST(sum(CASE WHEN TARGET = 1 THEN test_n ELSE 0 END) AS BIGINT) AS defaults,
  sum(CASE WHEN TARGET = 1 THEN test_n ELSE 0 END) / sum(test_n) AS default_rate FROM q
UNION ALL
SELECT 'train', CAST(sum(nc - test_n) AS BIGINT), CAST(sum(CASE WHEN TARGET = 1 THEN nc - test_n ELSE 0 END) AS BIGINT),
  sum(CASE WHEN TARGET = 1 THEN nc - test_n ELSE 0 END) / sum(nc - test_n) FROM q
