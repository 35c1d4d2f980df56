SELECT file_path, kind, nullif(regexp_extract(file_path, 'CIK([0-9]+)\.json$', 1), '') AS cik, landed_at,
       CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS valid
FROM (
  SELECT file_path, landed_at, body, 'companyfacts' AS kind FROM companyfacts_docs
  UNION ALL
  SELECT file_path, landed_at, body, 'submissions' AS kind FROM submissions_docs
)
