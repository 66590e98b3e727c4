-- Social-circle default share over 30 days.
SELECT SK_ID_CURR, (CASE WHEN (CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END) + 1 = 0 THEN NULL ELSE (CASE WHEN isnan(DEF_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE DEF_30_CNT_SOCIAL_CIRCLE END) / ((CASE WHEN isnan(OBS_30_CNT_SOCIAL_CIRCLE) THEN NULL ELSE OBS_30_CNT_SOCIAL_CIRCLE END) + 1) END) AS SOCIAL_CIRCLE_DEFAULT_RATE FROM applications
