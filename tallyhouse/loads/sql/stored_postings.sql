SELECT * EXCLUDE (load_date, outcome) FROM $screened_postings WHERE outcome = 'stored'
