WITH s AS (
  SELECT *, coalesce(fp IN ('Q1', 'Q2', 'Q3', 'Q4') OR form IN ('10-Q', '10-K'), false) AS passes
  FROM ({staged_facts}) x
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY cik, concept, period_end_date
      ORDER BY CASE WHEN unit IN ('USD', 'usd') THEN 1 WHEN unit LIKE '%USD%' THEN 2 ELSE 3 END,
               filed DESC NULLS LAST,
               ticker ASC NULLS FIRST, unit ASC NULLS FIRST, value ASC NULLS FIRST, accn ASC NULLS FIRST,
               fy ASC NULLS FIRST, fp ASC NULLS FIRST, form ASC NULLS FIRST, filed ASC NULLS FIRST) AS rn,
         count(*) FILTER (WHERE passes) OVER (PARTITION BY cik, concept, period_end_date) AS n_passing
  FROM s
)
SELECT cik, concept, period_end_date, form AS kept_form, fp AS kept_fp, CAST(n_passing AS BIGINT) AS n_passing
FROM ranked WHERE rn = 1 AND NOT passes AND n_passing > 0
