SELECT file_path, kind, cik, CASE WHEN cik IS NULL THEN 'bad_name' ELSE 'invalid_json' END AS reason
FROM ({landed_documents}) d
WHERE cik IS NULL OR NOT valid
