WITH train AS (
  SELECT model, prob, a.* EXCLUDE (SK_ID_CURR) FROM score_log l JOIN applications a USING (SK_ID_CURR) WHERE split = 'train'
), batch AS (
  SELECT model, prob, a.* EXCLUDE (SK_ID_CURR) FROM batch_scores b JOIN new_applications a USING (SK_ID_CURR)
), long AS (
  SELECT 't' AS side, model, unnest(['prob', 'AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'DAYS_EMPLOYED', 'DAYS_BIRTH', 'CNT_FAM_MEMBERS',
                                     'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3']) AS variable,
         unnest([prob, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_EMPLOYED, DAYS_BIRTH, CNT_FAM_MEMBERS, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3]) AS v
  FROM train
  UNION ALL
  SELECT 'b', model, unnest(['prob', 'AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'DAYS_EMPLOYED', 'DAYS_BIRTH', 'CNT_FAM_MEMBERS',
                             'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3']),
         unnest([prob, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_EMPLOYED, DAYS_BIRTH, CNT_FAM_MEMBERS, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3])
  FROM batch
), clean AS (SELECT side, model, variable, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM long),
ranked AS (
  SELECT model, variable, v, count(*) OVER (PARTITION BY model, variable ORDER BY v) AS upto, count(*) OVER (PARTITION BY model, variable) AS total
  FROM clean WHERE side = 't' AND v IS NOT NULL
), edges AS (
  SELECT model, variable, k, min(v) AS edge FROM ranked, range(1, 10) r(k) WHERE upto * 10 >= total * k GROUP BY 1, 2, 3
), binned AS (
  SELECT c.side, c.model, c.variable, CASE WHEN v IS NULL THEN -1 ELSE coalesce(len(list_filter(e.edges, lambda x: x < v)), 0) END AS bin
  FROM clean c LEFT JOIN (SELECT model, variable, list(edge) AS edges FROM edges GROUP BY 1, 2) e USING (model, variable)
), counts AS (
  SELECT model, variable, bin, count(*) FILTER (side = 't') AS t, count(*) FILTER (side = 'b') AS b FROM binned GROUP BY 1, 2, 3
), shares AS (
  SELECT *, sum(t) OVER w AS nt, sum(b) OVER w AS nb FROM counts WINDOW w AS (PARTITION BY model, variable)
)
SELECT model, variable, CAST(any_value(nt) AS BIGINT) AS n_train, CAST(any_value(nb) AS BIGINT) AS n_batch,
       sum((greatest(b / nb, 0.0001) - greatest(t / nt, 0.0001)) * ln(greatest(b / nb, 0.0001) / greatest(t / nt, 0.0001))) AS psi
FROM shares WHERE nt > 0 AND nb > 0
GROUP BY 1, 2
