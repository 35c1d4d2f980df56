SELECT s.cik,
       max(s.company_name) FILTER (WHERE s.filed IS NOT DISTINCT FROM m.max_filed) AS company_name,
       max(s.filed) AS filed
FROM ({staged_submissions}) s
JOIN (SELECT cik, max(filed) AS max_filed FROM ({staged_submissions}) x GROUP BY cik) m
  ON s.cik IS NOT DISTINCT FROM m.cik
GROUP BY s.cik
