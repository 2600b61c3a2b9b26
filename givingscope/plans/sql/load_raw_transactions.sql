select trans_date, family_name, recurring, description, amount, currency_type from gift_records
