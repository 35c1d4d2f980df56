SELECT cik, CAST(count(*) AS BIGINT) AS n FROM ({dim_company}) d
WHERE cik IS NOT NULL GROUP BY cik HAVING count(*) > 1
