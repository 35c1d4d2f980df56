SELECT cik, ticker, concept, unit, period_end_date, val, accn, fy, fp, form, filed, min(batch_date) AS batch_date
FROM raw_companyfacts GROUP BY cik, ticker, concept, unit, period_end_date, val, accn, fy, fp, form, filed
