SELECT cik, ticker, concept, unit, period_end_date, value, accn, filed, fy, fp, form FROM financial_facts
