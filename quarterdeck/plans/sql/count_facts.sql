SELECT CAST(count(*) AS BIGINT) AS total_rows FROM financial_facts
