SELECT * FROM ({staged_facts}) s WHERE period_end_date IS NULL
