SELECT * FROM $stored_postings WHERE oper_date IN (FROM $january)
