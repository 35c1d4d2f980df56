SELECT w.request_id, w.position, w.ticker
FROM ({watchlist_items}) w
WHERE w.ticker <> '' AND w.ticker NOT IN (SELECT ticker FROM ({ticker_directory}) d)
