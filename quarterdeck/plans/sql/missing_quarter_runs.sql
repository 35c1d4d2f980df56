SELECT cik, concept, last_before, first_after, round((first_after - last_before) * 4 / 365.25)::BIGINT - 1 AS n_missing
FROM (
  SELECT cik, concept, period_end_date AS last_before,
         lead(period_end_date) OVER (PARTITION BY cik, concept ORDER BY period_end_date) AS first_after
  FROM (SELECT DISTINCT cik, concept, period_end_date FROM financial_facts)
)
WHERE round((first_after - last_before) * 4 / 365.25) >= 2
