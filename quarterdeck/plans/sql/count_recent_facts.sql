SELECT CAST(count(*) AS BIGINT) AS recent_rows FROM financial_facts WHERE period_end_date >= DATE '2020-01-01'
