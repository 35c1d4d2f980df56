SELECT user_email, CAST(count(*) AS BIGINT) AS queries,
       CAST((sum(total_bytes_processed)::HUGEINT + 5000000) // 10000000 AS DOUBLE) / 100 AS gb_scanned
FROM job_log
WHERE statement_type = 'SELECT' AND creation_time >= TIMESTAMPTZ '2027-01-03 00:00:00+00'
GROUP BY user_email
ORDER BY gb_scanned DESC NULLS LAST, user_email ASC NULLS FIRST
