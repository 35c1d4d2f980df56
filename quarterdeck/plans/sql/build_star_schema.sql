SELECT 'stg_companyfacts' AS relation, CAST(count(*) AS BIGINT) AS n_rows FROM raw_companyfacts
UNION ALL SELECT 'stg_submissions', CAST(count(*) AS BIGINT) FROM raw_submissions
UNION ALL SELECT 'int_companyfacts_normalized', CAST(count(*) AS BIGINT)
  FROM (SELECT DISTINCT cik, concept, period_end_date FROM ({staged_facts}) s)
UNION ALL SELECT 'dim_company', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT cik FROM raw_submissions)
UNION ALL SELECT 'dim_concept', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT concept FROM raw_companyfacts)
UNION ALL SELECT 'fct_financials_quarterly', CAST(count(*) AS BIGINT) FROM ({quarterly_facts}) q
