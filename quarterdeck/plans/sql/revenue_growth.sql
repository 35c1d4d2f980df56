SELECT cik, concept, unit, period_end_date, value, previous_value,
       value - previous_value AS change,
       CASE WHEN previous_value <> 0 THEN (value - previous_value) / abs(previous_value) END AS growth
FROM (
  SELECT cik, concept, upper(unit) AS unit, period_end_date, value,
         CASE WHEN period_end_date - lag(period_end_date) OVER series <= 100 THEN lag(value) OVER series END AS previous_value
  FROM ({quarterly_facts}) q
  WHERE concept IN ('us-gaap:Revenues', 'us-gaap:SalesRevenueNet')
    AND fp IN ('Q1', 'Q2', 'Q3', 'Q4') AND period_end_date IS NOT NULL
  WINDOW series AS (PARTITION BY cik, concept, upper(unit) ORDER BY period_end_date)
)
