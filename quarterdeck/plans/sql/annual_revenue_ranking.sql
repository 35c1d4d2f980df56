WITH kept AS (
  SELECT * FROM (
    SELECT year(period_end_date)::INT AS year, unit, cik, concept, value, row_number() OVER (
        PARTITION BY year(period_end_date), unit, cik, concept
        ORDER BY period_end_date DESC, filed DESC NULLS LAST, value DESC) AS rn
    FROM ({revenue_years}) WHERE fp = 'FY'
  ) WHERE rn = 1
), revenues AS (
  SELECT year, unit, cik, coalesce(max(value) FILTER (WHERE concept = 'us-gaap:Revenues'), max(value)) AS revenue
  FROM kept GROUP BY year, unit, cik
), placed AS (
  SELECT *, rank() OVER (PARTITION BY year, unit ORDER BY revenue DESC) AS place,
         revenue / nullif(sum(revenue) OVER (PARTITION BY year, unit), 0) AS share
  FROM revenues
)
SELECT p.*, b.place - p.place AS places_gained
FROM placed p LEFT JOIN placed b ON b.cik = p.cik AND b.unit = p.unit AND b.year = p.year - 1
