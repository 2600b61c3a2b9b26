select 'donor_type' as column_name, count(donor_type) as count, count(distinct donor_type) as unique,
       coalesce((select max(n) from (select count(*) as n from donor_records where donor_type is not null group by donor_type)), 0) as freq
from donor_records
union all
select 'family_name' as column_name, count(family_name) as count, count(distinct family_name) as unique,
       coalesce((select max(n) from (select count(*) as n from donor_records where family_name is not null group by family_name)), 0) as freq
from donor_records
union all
select 'email' as column_name, count(email) as count, count(distinct email) as unique,
       coalesce((select max(n) from (select count(*) as n from donor_records where email is not null group by email)), 0) as freq
from donor_records
union all
select 'address_line_1' as column_name, count(address_line_1) as count, count(distinct address_line_1) as unique,
       coalesce((select max(n) from (select count(*) as n from donor_records where address_line_1 is not null group by address_line_1)), 0) as freq
from donor_records
union all
select 'address_line_2' as column_name, count(address_line_2) as count, count(distinct address_line_2) as unique,
       coalesce((select max(n) from (select count(*) as n from donor_records where address_line_2 is not null group by address_line_2)), 0) as freq
from donor_records
union all
select 'city' as column_name, count(city) as count, count(distinct city) as unique,
       coalesce((select max(n) from (select count(*) as n from donor_records where city is not null group by city)), 0) as freq
from donor_records
union all
select 'state' as column_name, count(state) as count, count(distinct state) as unique,
       coalesce((select max(n) from (select count(*) as n from donor_records where state is not null group by state)), 0) as freq
from donor_records
union all
select 'postal_code' as column_name, count(postal_code) as count, count(distinct postal_code) as unique,
       coalesce((select max(n) from (select count(*) as n from donor_records where postal_code is not null group by postal_code)), 0) as freq
from donor_records
union all
select 'country' as column_name, count(country) as count, count(distinct country) as unique,
       coalesce((select max(n) from (select count(*) as n from donor_records where country is not null group by country)), 0) as freq
from donor_records
union all
select 'file_name' as column_name, count(file_name) as count, count(distinct file_name) as unique,
       coalesce((select max(n) from (select count(*) as n from donor_records where file_name is not null group by file_name)), 0) as freq
from donor_records
