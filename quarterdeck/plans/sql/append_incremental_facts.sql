SELECT * FROM ({quarterly_facts}) q
WHERE period_end_date > (SELECT coalesce(max(period_end_date), DATE '2000-01-01') FROM financial_facts)
