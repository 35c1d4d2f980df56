SELECT upper(ticker) AS ticker,
       arg_max(CASE WHEN length(CAST(cik_str AS VARCHAR)) >= 10 THEN CAST(cik_str AS VARCHAR)
                    ELSE lpad(CAST(cik_str AS VARCHAR), 10, '0') END,
               TRY_CAST(entry_key AS DECIMAL(38, 0))) AS cik
FROM company_tickers
WHERE ticker IS NOT NULL
GROUP BY upper(ticker)
