SELECT cik, period_end_date, ttm_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY cik ORDER BY period_end_date DESC NULLS LAST, concept DESC) AS rn
  FROM (
    SELECT cik, concept, period_end_date,
           sum(value) OVER (PARTITION BY cik ORDER BY period_end_date ASC NULLS FIRST, concept ASC
                            ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS ttm_revenue
    FROM ({quarterly_facts}) q
    WHERE concept IN ('us-gaap:Revenues', 'us-gaap:SalesRevenueNet')
  )
) WHERE rn = 1
