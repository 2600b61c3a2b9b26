with pair_rule as (
    select raw_name, raw_email, min(canonical_name) as canonical
    from name_lookup where raw_name is not null and raw_email is not null
    group by raw_name, raw_email
),
email_rule as (
    select raw_email, min(canonical_name) as canonical
    from name_lookup where raw_email is not null group by raw_email
),
donors_d as (
    select d.donor_type, coalesce(r.canonical, d.family_name) as family_name, d.email, d.address_line_1,
           d.address_line_2, d.city, d.state, d.postal_code, d.country, d.file_name
    from donor_records d
    left join pair_rule r on d.family_name = r.raw_name and d.email = r.raw_email
),
variants as (
    select d.family_name as variant, min(e.canonical) as canonical
    from donors_d d join email_rule e on d.email = e.raw_email
    where d.family_name is not null
    group by d.family_name
)
select d.donor_type, coalesce(v.canonical, d.family_name) as family_name, d.email, d.address_line_1,
       d.address_line_2, d.city, d.state, d.postal_code, d.country, d.file_name
from donors_d d left join variants v on d.family_name = v.variant
