select 'donor_records' as table_name, 'donor_type' as column_name, count(*) filter (where donor_type is null) as nulls, count(*) filter (where regexp_full_match(donor_type, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from donor_records
union all
select 'donor_records' as table_name, 'family_name' as column_name, count(*) filter (where family_name is null) as nulls, count(*) filter (where regexp_full_match(family_name, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from donor_records
union all
select 'donor_records' as table_name, 'email' as column_name, count(*) filter (where email is null) as nulls, count(*) filter (where regexp_full_match(email, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from donor_records
union all
select 'donor_records' as table_name, 'address_line_1' as column_name, count(*) filter (where address_line_1 is null) as nulls, count(*) filter (where regexp_full_match(address_line_1, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from donor_records
union all
select 'donor_records' as table_name, 'address_line_2' as column_name, count(*) filter (where address_line_2 is null) as nulls, count(*) filter (where regexp_full_match(address_line_2, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from donor_records
union all
select 'donor_records' as table_name, 'city' as column_name, count(*) filter (where city is null) as nulls, count(*) filter (where regexp_full_match(city, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from donor_records
union all
select 'donor_records' as table_name, 'state' as column_name, count(*) filter (where state is null) as nulls, count(*) filter (where regexp_full_match(state, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from donor_records
union all
select 'donor_records' as table_name, 'postal_code' as column_name, count(*) filter (where postal_code is null) as nulls, count(*) filter (where regexp_full_match(postal_code, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from donor_records
union all
select 'donor_records' as table_name, 'country' as column_name, count(*) filter (where country is null) as nulls, count(*) filter (where regexp_full_match(country, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from donor_records
union all
select 'donor_records' as table_name, 'file_name' as column_name, count(*) filter (where file_name is null) as nulls, count(*) filter (where regexp_full_match(file_name, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from donor_records
union all
select 'gift_records' as table_name, 'trans_date' as column_name, count(*) filter (where trans_date is null) as nulls, count(*) filter (where regexp_full_match(trans_date, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from gift_records
union all
select 'gift_records' as table_name, 'family_name' as column_name, count(*) filter (where family_name is null) as nulls, count(*) filter (where regexp_full_match(family_name, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from gift_records
union all
select 'gift_records' as table_name, 'recurring' as column_name, count(*) filter (where recurring is null) as nulls, count(*) filter (where regexp_full_match(recurring, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from gift_records
union all
select 'gift_records' as table_name, 'description' as column_name, count(*) filter (where description is null) as nulls, count(*) filter (where regexp_full_match(description, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from gift_records
union all
select 'gift_records' as table_name, 'amount' as column_name, count(*) filter (where amount is null) as nulls, 0 as blanks from gift_records
union all
select 'gift_records' as table_name, 'currency_type' as column_name, count(*) filter (where currency_type is null) as nulls, count(*) filter (where regexp_full_match(currency_type, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from gift_records
union all
select 'gift_records' as table_name, 'file_name' as column_name, count(*) filter (where file_name is null) as nulls, count(*) filter (where regexp_full_match(file_name, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) as blanks from gift_records
