WITH old AS (
  SELECT cik, concept, period_end_date, any_value(value) AS old_value FROM financial_facts
  GROUP BY cik, concept, period_end_date
), due AS (
  SELECT * FROM ({quarterly_facts}) q
  WHERE period_end_date IS NOT NULL AND period_end_date <= (SELECT max(period_end_date) FROM financial_facts)
)
SELECT d.cik, d.concept, d.period_end_date, d.value, o.old_value,
       CASE WHEN o.cik IS NULL AND o.concept IS NULL AND o.period_end_date IS NULL THEN 'missing' ELSE 'restated' END AS reason
FROM due d LEFT JOIN old o
  ON d.cik IS NOT DISTINCT FROM o.cik AND d.concept IS NOT DISTINCT FROM o.concept AND d.period_end_date = o.period_end_date
WHERE o.period_end_date IS NULL OR d.value IS DISTINCT FROM o.old_value
