WITH stg AS ({staged_facts}), subs AS ({staged_submissions}), norm AS ({normalized_facts}),
     dim AS ({dim_company}), fct AS ({quarterly_facts})
SELECT *, n_failed = 0 AS passed FROM (
SELECT 'stg_companyfacts' AS relation, 'not_null' AS check_name, 'period_end_date' AS column_name,
       CAST(count(*) FILTER (WHERE period_end_date IS NULL) AS BIGINT) AS n_failed FROM stg
UNION ALL SELECT 'stg_companyfacts', 'not_null', 'concept', CAST(count(*) FILTER (WHERE concept IS NULL) AS BIGINT) FROM stg
UNION ALL SELECT 'stg_submissions', 'not_null', 'accession_no', CAST(count(*) FILTER (WHERE accession_no IS NULL) AS BIGINT) FROM subs
UNION ALL SELECT 'int_companyfacts_normalized', 'not_null', 'period_end_date', CAST(count(*) FILTER (WHERE period_end_date IS NULL) AS BIGINT) FROM norm
UNION ALL SELECT 'dim_company', 'unique', 'cik', CAST(count(*) AS BIGINT) FROM (SELECT cik FROM dim WHERE cik IS NOT NULL GROUP BY cik HAVING count(*) > 1)
UNION ALL SELECT 'dim_company', 'not_null', 'cik', CAST(count(*) FILTER (WHERE cik IS NULL) AS BIGINT) FROM dim
UNION ALL SELECT 'fct_financials_quarterly', 'not_null', 'period_end_date', CAST(count(*) FILTER (WHERE period_end_date IS NULL) AS BIGINT) FROM fct
UNION ALL SELECT 'fct_financials_quarterly', 'relationships', 'cik', CAST(count(*) AS BIGINT) FROM fct
  WHERE cik IS NOT NULL AND cik NOT IN (SELECT cik FROM dim WHERE cik IS NOT NULL)
)
