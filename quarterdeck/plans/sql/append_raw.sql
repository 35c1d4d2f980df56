SELECT r.* FROM raw_companyfacts r
JOIN (SELECT DISTINCT batch_date AS load_day FROM raw_companyfacts) d ON r.batch_date <= d.load_day
