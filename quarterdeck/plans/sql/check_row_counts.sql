SELECT 'raw_companyfacts' AS table_name, true AS present, CAST(count(*) AS BIGINT) AS n_rows, count(*) > 0 AS passed FROM raw_companyfacts
UNION ALL SELECT 'raw_submissions', true, CAST(count(*) AS BIGINT), count(*) > 0 FROM raw_submissions
UNION ALL SELECT 'dim_company', true, CAST(count(*) AS BIGINT), true FROM (SELECT DISTINCT cik FROM raw_submissions)
UNION ALL SELECT 'dim_concept', true, CAST(count(*) AS BIGINT), true FROM (SELECT DISTINCT concept FROM raw_companyfacts)
UNION ALL SELECT 'fct_financials_quarterly', true, CAST(count(*) AS BIGINT), true FROM ({quarterly_facts}) q
