SELECT cik, upper(ticker) AS ticker, company_name, accession_no, form,
       CASE WHEN regexp_full_match(filed, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_strptime(filed, '%Y-%m-%d')::DATE END AS filed,
       CASE WHEN regexp_full_match(report_period, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_strptime(report_period, '%Y-%m-%d')::DATE END AS report_period
FROM raw_submissions
