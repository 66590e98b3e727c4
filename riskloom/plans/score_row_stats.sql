-- Mean, min, max and sample std of the external scores of a row, from its values listed one per row.
WITH v AS (SELECT SK_ID_CURR, (CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS x FROM applications UNION ALL SELECT SK_ID_CURR, (CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) FROM applications UNION ALL SELECT SK_ID_CURR, (CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) FROM applications)
SELECT SK_ID_CURR, avg(x) AS EXT_SOURCE_MEAN, min(x) AS EXT_SOURCE_MIN, max(x) AS EXT_SOURCE_MAX, stddev_samp(x) AS EXT_SOURCE_STD FROM v GROUP BY SK_ID_CURR
