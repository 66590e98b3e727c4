-- Applicants per class and their share.
SELECT TARGET, count(*) AS n, 100e0 * count(*) / (SELECT count(*) FROM applications) AS pct FROM applications GROUP BY TARGET
