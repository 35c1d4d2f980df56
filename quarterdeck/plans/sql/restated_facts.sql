SELECT cik, concept, unit, period_end_date,
       CAST(count(DISTINCT value) AS BIGINT) AS n_values, min(value) AS min_value, max(value) AS max_value,
       CAST(count(DISTINCT accn) AS BIGINT) AS n_filings, max(filed) AS last_filed
FROM ({staged_facts}) s
GROUP BY cik, concept, unit, period_end_date
HAVING count(DISTINCT value) >= 2
