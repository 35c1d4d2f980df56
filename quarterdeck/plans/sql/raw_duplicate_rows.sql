WITH per_day AS (
  SELECT cik, ticker, concept, unit, period_end_date, val, accn, fy, fp, form, filed, batch_date,
         count(*) AS copies
  FROM raw_companyfacts
  GROUP BY ALL
), marked AS (
  SELECT *, batch_date > min(batch_date) OVER (
      PARTITION BY cik, ticker, concept, unit, period_end_date, val, accn, fy, fp, form, filed) AS seen_before
  FROM per_day
)
SELECT batch_date, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_extra, CAST(count(*) FILTER (WHERE seen_before) AS BIGINT) AS n_seen_before
FROM marked GROUP BY batch_date
