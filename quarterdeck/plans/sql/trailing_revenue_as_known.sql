WITH quarters AS (
  SELECT * FROM ({revenue_years}) WHERE fp IN ('Q1', 'Q2', 'Q3', 'Q4') AND filed IS NOT NULL
), dates AS (
  SELECT DISTINCT cik, concept, unit, filed AS as_of FROM quarters
), known AS (
  SELECT * FROM (
    SELECT cik, concept, unit, as_of, q.period_end_date AS quarter, q.value,
           max(q.period_end_date) OVER (PARTITION BY cik, concept, unit, as_of) AS period_end_date,
           row_number() OVER (PARTITION BY cik, concept, unit, as_of, q.period_end_date ORDER BY q.filed DESC, q.value DESC) AS rn
    FROM dates d JOIN quarters q USING (cik, concept, unit) WHERE q.filed <= d.as_of
  ) WHERE rn = 1
)
SELECT cik, concept, unit, as_of, period_end_date, count(*) AS n_quarters,
       CASE WHEN count(*) = 4 THEN sum(value) END AS trailing_revenue
FROM known WHERE period_end_date - quarter <= 300
GROUP BY cik, concept, unit, as_of, period_end_date
