-- over donor_chain
select 'family_name' as column_name, count(*) filter (where family_name is null) as failures, count(*) filter (where family_name is null) = 0 as passed from base
union all
select 'email' as column_name, count(*) filter (where email is null) as failures, count(*) filter (where email is null) = 0 as passed from base
union all
select 'monetary' as column_name, count(*) filter (where monetary is null) as failures, count(*) filter (where monetary is null) = 0 as passed from base
union all
select 'frequency' as column_name, count(*) filter (where frequency is null) as failures, count(*) filter (where frequency is null) = 0 as passed from base
union all
select 'donation_start_date' as column_name, count(*) filter (where donation_start_date is null) as failures, count(*) filter (where donation_start_date is null) = 0 as passed from base
union all
select 'last_donation_date' as column_name, count(*) filter (where last_donation_date is null) as failures, count(*) filter (where last_donation_date is null) = 0 as passed from base
union all
select 'is_recurring' as column_name, count(*) filter (where is_recurring is null) as failures, count(*) filter (where is_recurring is null) = 0 as passed from base
