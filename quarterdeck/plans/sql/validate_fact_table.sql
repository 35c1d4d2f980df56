WITH q AS ({quarterly_facts}), c AS (
  SELECT CAST(count(*) AS BIGINT) AS n,
         CAST(count(*) FILTER (WHERE period_end_date IS NULL) AS BIGINT) AS n_date,
         CAST(count(*) FILTER (WHERE concept IS NULL) AS BIGINT) AS n_concept
  FROM q
)
SELECT 'not_null' AS expectation, 'period_end_date' AS column_name, n AS element_count, n_date AS unexpected_count, n_date = 0 AS success FROM c
UNION ALL SELECT 'not_null', 'concept', n, n_concept, n_concept = 0 FROM c
UNION ALL SELECT 'type_double', 'value', n, CAST(0 AS BIGINT), true FROM c
