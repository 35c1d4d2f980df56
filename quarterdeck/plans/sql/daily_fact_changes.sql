WITH days AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (
        PARTITION BY batch_date, cik, concept, unit, period_end_date ORDER BY filed DESC NULLS LAST, value DESC) AS rn
    FROM ({staged_facts_by_day}) s
    WHERE period_end_date IS NOT NULL AND value IS NOT NULL
  ) WHERE rn = 1
), known AS (
  SELECT d.batch_date, d.cik, d.concept, d.unit, d.period_end_date, (
      SELECT arg_max(e.value, (coalesce(e.filed, DATE '0001-01-01'), e.value)) FROM days e
      WHERE e.cik = d.cik AND e.concept = d.concept AND e.unit = d.unit
        AND e.period_end_date = d.period_end_date AND e.batch_date <= d.batch_date) AS value
  FROM days d
), both_values AS (
  SELECT *, lag(value) OVER (PARTITION BY cik, concept, unit, period_end_date ORDER BY batch_date) AS old_value FROM known
)
SELECT * FROM both_values WHERE value IS DISTINCT FROM old_value
