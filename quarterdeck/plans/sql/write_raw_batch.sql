SELECT cik, ticker, concept, unit, period_end_date, val, accn, fy, fp, form, filed
FROM raw_companyfacts WHERE batch_date = '20261215'
