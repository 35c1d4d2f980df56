SELECT cik, concept, period_end_date, value FROM ({quarterly_facts}) q
WHERE concept IN ('us-gaap:Revenues', 'us-gaap:SalesRevenueNet')
