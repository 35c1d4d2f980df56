SELECT cik, concept, period_end_date FROM ({quarterly_facts}) q
WHERE cik IS NOT NULL AND cik NOT IN (SELECT cik FROM ({dim_company}) d WHERE cik IS NOT NULL)
