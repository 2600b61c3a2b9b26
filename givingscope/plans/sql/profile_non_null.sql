select 'donor_records' as table_name, 'donor_type' as column_name, 'string' as data_type, count(donor_type) as non_null, count(*) as rows from donor_records
union all
select 'donor_records' as table_name, 'family_name' as column_name, 'string' as data_type, count(family_name) as non_null, count(*) as rows from donor_records
union all
select 'donor_records' as table_name, 'email' as column_name, 'string' as data_type, count(email) as non_null, count(*) as rows from donor_records
union all
select 'donor_records' as table_name, 'address_line_1' as column_name, 'string' as data_type, count(address_line_1) as non_null, count(*) as rows from donor_records
union all
select 'donor_records' as table_name, 'address_line_2' as column_name, 'string' as data_type, count(address_line_2) as non_null, count(*) as rows from donor_records
union all
select 'donor_records' as table_name, 'city' as column_name, 'string' as data_type, count(city) as non_null, count(*) as rows from donor_records
union all
select 'donor_records' as table_name, 'state' as column_name, 'string' as data_type, count(state) as non_null, count(*) as rows from donor_records
union all
select 'donor_records' as table_name, 'postal_code' as column_name, 'string' as data_type, count(postal_code) as non_null, count(*) as rows from donor_records
union all
select 'donor_records' as table_name, 'country' as column_name, 'string' as data_type, count(country) as non_null, count(*) as rows from donor_records
union all
select 'donor_records' as table_name, 'file_name' as column_name, 'string' as data_type, count(file_name) as non_null, count(*) as rows from donor_records
union all
select 'gift_records' as table_name, 'trans_date' as column_name, 'string' as data_type, count(trans_date) as non_null, count(*) as rows from gift_records
union all
select 'gift_records' as table_name, 'family_name' as column_name, 'string' as data_type, count(family_name) as non_null, count(*) as rows from gift_records
union all
select 'gift_records' as table_name, 'recurring' as column_name, 'string' as data_type, count(recurring) as non_null, count(*) as rows from gift_records
union all
select 'gift_records' as table_name, 'description' as column_name, 'string' as data_type, count(description) as non_null, count(*) as rows from gift_records
union all
select 'gift_records' as table_name, 'amount' as column_name, 'double' as data_type, count(amount) as non_null, count(*) as rows from gift_records
union all
select 'gift_records' as table_name, 'currency_type' as column_name, 'string' as data_type, count(currency_type) as non_null, count(*) as rows from gift_records
union all
select 'gift_records' as table_name, 'file_name' as column_name, 'string' as data_type, count(file_name) as non_null, count(*) as rows from gift_records
