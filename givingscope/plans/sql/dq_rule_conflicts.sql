with rules as (select distinct raw_name, canonical_name, raw_email, payment_type from name_lookup)

select 'name' as kind, raw_name, cast(null as varchar) as raw_email, cast(null as varchar) as payment_type,
       count(distinct canonical_name) as canonical_names
from rules where raw_email is null group by raw_name having count(distinct canonical_name) > 1
union all
select 'email', null, raw_email, null, count(distinct canonical_name)
from rules where raw_email is not null group by raw_email having count(distinct canonical_name) > 1
union all
select 'payment', raw_name, null, payment_type, count(distinct canonical_name)
from rules where payment_type is not null group by raw_name, payment_type having count(distinct canonical_name) > 1
