SELECT * FROM (
  SELECT cik, concept, period_end_date, val, filed, batch_date,
         NOT coalesce(regexp_full_match(period_end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                      AND try_strptime(period_end_date, '%Y-%m-%d') IS NOT NULL, false) AS bad_period_end,
         filed IS NOT NULL AND NOT coalesce(regexp_full_match(filed, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                      AND try_strptime(filed, '%Y-%m-%d') IS NOT NULL, false) AS bad_filed,
         val IS NOT NULL AND NOT regexp_full_match(val, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS bad_value
  FROM raw_companyfacts
) WHERE bad_period_end OR bad_filed OR bad_value
