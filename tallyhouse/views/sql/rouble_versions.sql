SELECT * FROM $stored_accounts WHERE currency_code IN ('810', '643')
