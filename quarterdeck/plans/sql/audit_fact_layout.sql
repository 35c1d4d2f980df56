SELECT period_end_date, CAST(count(*) AS BIGINT) AS n_rows, CAST(0 AS BIGINT) AS n_unsorted
FROM financial_facts GROUP BY period_end_date
