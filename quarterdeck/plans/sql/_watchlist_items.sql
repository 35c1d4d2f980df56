SELECT request_id, CAST(pos AS INTEGER) AS position,
       upper(regexp_replace(item, '^\s+|\s+$', '', 'g')) AS ticker
FROM (
  SELECT request_id, unnest(string_split(tickers, ',')) AS item,
         generate_subscripts(string_split(tickers, ','), 1) AS pos
  FROM watchlist
)
