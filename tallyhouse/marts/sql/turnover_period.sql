SELECT * FROM $all_turnover WHERE oper_date IN (FROM $january)
