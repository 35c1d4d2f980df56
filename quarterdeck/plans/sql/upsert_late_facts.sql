WITH both_tables AS (
  SELECT *, 1 AS stored FROM financial_facts
  UNION ALL BY NAME
  SELECT *, 0 AS stored FROM ({quarterly_facts}) WHERE period_end_date IS NOT NULL
)
SELECT cik, ticker, concept, unit, period_end_date, value, accn, filed, fy, fp, form
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cik, concept, period_end_date
      ORDER BY CASE WHEN unit IN ('USD', 'usd') THEN 1 WHEN unit LIKE '%USD%' THEN 2 ELSE 3 END,
               filed DESC NULLS LAST, stored DESC) AS rn
  FROM both_tables
) WHERE rn = 1
