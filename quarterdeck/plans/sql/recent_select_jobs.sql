SELECT job_id, user_email, creation_time, statement_type, total_bytes_processed FROM job_log
WHERE statement_type = 'SELECT' AND creation_time >= TIMESTAMPTZ '2027-01-03 00:00:00+00'
