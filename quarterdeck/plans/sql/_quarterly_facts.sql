SELECT * FROM ({normalized_facts}) n
WHERE coalesce(fp IN ('Q1', 'Q2', 'Q3', 'Q4') OR form IN ('10-Q', '10-K'), false)
