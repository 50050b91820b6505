SELECT * FROM $stored_postings WHERE oper_date = DATE '2018-01-09'
