-- Fixed-weight blend of the external scores.
SELECT SK_ID_CURR, 0.25e0 * (CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) + 0.5e0 * (CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) + 0.25e0 * (CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS EXT_SOURCE_WEIGHTED FROM applications
