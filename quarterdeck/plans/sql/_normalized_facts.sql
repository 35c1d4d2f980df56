SELECT cik, ticker, concept, unit, period_end_date, value, accn, filed, fy, fp, form
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cik, concept, period_end_date
      ORDER BY CASE WHEN unit IN ('USD', 'usd') THEN 1 WHEN unit LIKE '%USD%' THEN 2 ELSE 3 END,
               filed DESC NULLS LAST,
               ticker ASC NULLS FIRST, unit ASC NULLS FIRST, value ASC NULLS FIRST, accn ASC NULLS FIRST,
               fy ASC NULLS FIRST, fp ASC NULLS FIRST, form ASC NULLS FIRST, filed ASC NULLS FIRST) AS rn
  FROM ({staged_facts}) s
) WHERE rn = 1
