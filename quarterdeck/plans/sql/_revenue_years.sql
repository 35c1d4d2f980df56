SELECT * FROM (
  SELECT cik, concept, upper(unit) AS unit, fp,
         CASE WHEN regexp_full_match(period_end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN try_strptime(period_end_date, '%Y-%m-%d')::DATE END AS period_end_date,
         CASE WHEN regexp_full_match(val, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(val AS DOUBLE) END AS value,
         CASE WHEN regexp_full_match(filed, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN try_strptime(filed, '%Y-%m-%d')::DATE END AS filed
  FROM raw_fiscal_years
  WHERE concept IN ('us-gaap:Revenues', 'us-gaap:SalesRevenueNet')
) WHERE period_end_date IS NOT NULL AND value IS NOT NULL
