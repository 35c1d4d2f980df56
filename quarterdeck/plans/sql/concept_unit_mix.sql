SELECT concept, CAST(count(*) AS BIGINT) AS n_facts,
       CAST(count(*) FILTER (WHERE unit_rank = 1) AS BIGINT) AS n_usd,
       CAST(count(*) FILTER (WHERE unit_rank = 2) AS BIGINT) AS n_other_usd,
       CAST(count(*) FILTER (WHERE unit_rank = 3) AS BIGINT) AS n_other_units,
       CAST(count(*) FILTER (WHERE latest IS NOT NULL AND (filed IS NULL OR filed < latest)) AS BIGINT) AS n_decided_by_unit
FROM (
  SELECT *, max(filed) OVER (PARTITION BY cik, concept, period_end_date) AS latest,
         row_number() OVER (PARTITION BY cik, concept, period_end_date ORDER BY unit_rank, filed DESC NULLS LAST) AS place
  FROM (SELECT *, CASE WHEN unit IN ('USD', 'usd') THEN 1 WHEN unit LIKE '%USD%' THEN 2 ELSE 3 END AS unit_rank
        FROM ({staged_facts}) s)
)
WHERE place = 1
GROUP BY concept
