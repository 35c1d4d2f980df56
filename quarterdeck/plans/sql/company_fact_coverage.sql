SELECT cik, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT concept) AS BIGINT) AS n_concepts,
       min(period_end_date) AS first_period, max(period_end_date) AS last_period
FROM financial_facts GROUP BY cik
