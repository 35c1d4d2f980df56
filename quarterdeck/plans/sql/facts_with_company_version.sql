SELECT f.cik, f.concept, f.period_end_date, f.filed, h.company_name, h.valid_from
FROM financial_facts f
LEFT JOIN company_snapshot h
  ON f.cik = h.cik AND f.filed IS NOT NULL AND h.valid_from <= f.filed
 AND (h.valid_to IS NULL OR h.valid_to > f.filed)
