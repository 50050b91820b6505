SELECT * FROM $distinct_deals
