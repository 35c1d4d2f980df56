SELECT * FROM raw_companyfacts WHERE batch_date BETWEEN '20261201' AND '20261215'
