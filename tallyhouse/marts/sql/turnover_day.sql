SELECT * FROM $all_turnover WHERE oper_date = DATE '2018-01-09'
