WITH staged AS (
  SELECT cik, company_name, batch_date,
         CASE WHEN regexp_full_match(filed, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN try_strptime(filed, '%Y-%m-%d')::DATE END AS filed
  FROM raw_submissions
),
per_day AS (
  SELECT cik, batch_date,
         max(coalesce(CAST(filed AS VARCHAR), '0000-00-00') || '|' || coalesce(company_name, '')) AS day_key
  FROM staged GROUP BY cik, batch_date
),
states AS (
  SELECT cik, batch_date AS step,
         max(day_key) OVER (PARTITION BY cik ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM per_day
),
typed AS (
  SELECT cik, step, substr(k, strpos(k, '|') + 1) AS company_name,
         CAST(nullif(substr(k, 1, strpos(k, '|') - 1), '0000-00-00') AS DATE) AS filed
  FROM states
),
open_versions AS (
  SELECT cik, any_value(filed) AS open_filed FROM company_snapshot WHERE valid_to IS NULL GROUP BY cik
),
steps AS (
  SELECT t.*, o.cik IS NOT NULL AS has_open, o.open_filed,
         max(t.filed) OVER (PARTITION BY t.cik ORDER BY t.step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM typed t LEFT JOIN open_versions o ON t.cik = o.cik
),
events AS (
  SELECT * FROM steps
  WHERE CASE
          WHEN filed IS NULL OR (has_open AND open_filed IS NULL) THEN false
          WHEN NOT has_open AND prior_max IS NULL THEN true
          ELSE coalesce(filed > greatest(coalesce(open_filed, prior_max), coalesce(prior_max, open_filed)), false)
        END
),
closing AS (
  SELECT cik, arg_min(filed, step) AS closed_at FROM events GROUP BY cik
)
SELECT h.cik, h.company_name, h.filed, h.scd_id, h.updated_at, h.valid_from,
       CASE WHEN h.valid_to IS NULL AND c.closed_at IS NOT NULL THEN c.closed_at ELSE h.valid_to END AS valid_to
FROM company_snapshot h LEFT JOIN closing c ON h.cik = c.cik
UNION ALL
SELECT cik, company_name, filed, md5(concat_ws('|', cik, coalesce(CAST(filed AS VARCHAR), ''))), filed, filed,
       lead(filed) OVER (PARTITION BY cik ORDER BY step)
FROM events
