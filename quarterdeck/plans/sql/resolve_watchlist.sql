SELECT w.request_id, w.position, w.ticker, d.cik
FROM ({watchlist_items}) w JOIN ({ticker_directory}) d ON w.ticker = d.ticker
