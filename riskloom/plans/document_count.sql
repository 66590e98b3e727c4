-- Documents submitted, a missing flag counting 0.
SELECT SK_ID_CURR, CAST(coalesce(FLAG_DOCUMENT_2, 0) + coalesce(FLAG_DOCUMENT_3, 0) + coalesce(FLAG_DOCUMENT_4, 0) + coalesce(FLAG_DOCUMENT_5, 0) + coalesce(FLAG_DOCUMENT_6, 0) + coalesce(FLAG_DOCUMENT_7, 0) + coalesce(FLAG_DOCUMENT_8, 0) + coalesce(FLAG_DOCUMENT_9, 0) + coalesce(FLAG_DOCUMENT_10, 0) + coalesce(FLAG_DOCUMENT_11, 0) + coalesce(FLAG_DOCUMENT_12, 0) + coalesce(FLAG_DOCUMENT_13, 0) + coalesce(FLAG_DOCUMENT_14, 0) + coalesce(FLAG_DOCUMENT_15, 0) + coalesce(FLAG_DOCUMENT_16, 0) + coalesce(FLAG_DOCUMENT_17, 0) + coalesce(FLAG_DOCUMENT_18, 0) + coalesce(FLAG_DOCUMENT_19, 0) + coalesce(FLAG_DOCUMENT_20, 0) + coalesce(FLAG_DOCUMENT_21, 0) AS BIGINT) AS TOTAL_DOCUMENTS_SUBMITTED FROM applications
