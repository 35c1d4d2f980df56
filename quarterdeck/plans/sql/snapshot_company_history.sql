WITH state AS ({company_state}),
open_versions AS (
  SELECT cik, any_value(filed) AS open_filed FROM company_snapshot WHERE valid_to IS NULL GROUP BY cik
),
opened AS (
  SELECT s.cik, s.company_name, s.filed
  FROM state s LEFT JOIN open_versions o ON s.cik = o.cik
  WHERE s.filed IS NOT NULL AND (o.cik IS NULL OR s.filed > o.open_filed)
)
SELECT h.cik, h.company_name, h.filed, h.scd_id, h.updated_at, h.valid_from,
       CASE WHEN h.valid_to IS NULL AND e.cik IS NOT NULL THEN e.filed ELSE h.valid_to END AS valid_to
FROM company_snapshot h LEFT JOIN opened e ON h.cik = e.cik
UNION ALL
SELECT cik, company_name, filed, md5(concat_ws('|', cik, coalesce(CAST(filed AS VARCHAR), ''))),
       filed, filed, CAST(NULL AS DATE)
FROM opened
