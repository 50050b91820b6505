SELECT * FROM $balance_period WHERE oper_date = DATE '2018-01-01'
