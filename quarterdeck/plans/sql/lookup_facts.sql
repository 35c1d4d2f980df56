SELECT cik, concept, period_end_date, value FROM financial_facts
WHERE period_end_date >= DATE '2020-01-01' AND cik = '0089990001' AND concept = 'us-gaap:Revenues'
