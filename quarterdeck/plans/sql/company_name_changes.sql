SELECT cik, valid_from, previous_name, company_name FROM (
  SELECT cik, company_name, valid_from,
         lag(company_name) OVER w AS previous_name,
         row_number() OVER w AS n
  FROM company_snapshot
  WINDOW w AS (PARTITION BY cik ORDER BY valid_from ASC NULLS FIRST, scd_id ASC)
) WHERE n = 1 OR company_name IS DISTINCT FROM previous_name
