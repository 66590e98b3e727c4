-- Youngest, oldest and mean age in years.
SELECT min(abs(DAYS_BIRTH) / 365e0) AS min_age, max(abs(DAYS_BIRTH) / 365e0) AS max_age, avg(abs(DAYS_BIRTH) / 365e0) AS mean_age FROM applications WHERE DAYS_BIRTH IS NOT NULL
