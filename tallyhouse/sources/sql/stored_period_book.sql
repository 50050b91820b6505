SELECT * FROM $period_book
