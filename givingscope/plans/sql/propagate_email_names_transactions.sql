with pair_rule as (
    select raw_name, raw_email, min(canonical_name) as canonical
    from name_lookup where raw_name is not null and raw_email is not null
    group by raw_name, raw_email
),
email_rule as (
    select raw_email, min(canonical_name) as canonical
    from name_lookup where raw_email is not null group by raw_email
),
payment_rule as (
    select raw_name, payment_type, min(canonical_name) as canonical
    from name_lookup where raw_name is not null and payment_type is not null
    group by raw_name, payment_type
),
donors_d as (
    select coalesce(r.canonical, d.family_name) as family_name, d.email
    from donor_records d
    left join pair_rule r on d.family_name = r.raw_name and d.email = r.raw_email
),
variants as (
    select d.family_name as variant, min(e.canonical) as canonical
    from donors_d d join email_rule e on d.email = e.raw_email
    where d.family_name is not null
    group by d.family_name
),
gifts_d as (
    select g.trans_date, coalesce(p.canonical, g.family_name) as family_name, g.recurring, g.description,
           g.amount, g.currency_type, g.file_name
    from gift_records g
    left join payment_rule p on g.family_name = p.raw_name and g.currency_type = p.payment_type
)
select g.trans_date, coalesce(v.canonical, g.family_name) as family_name, g.recurring, g.description,
       g.amount, g.currency_type, g.file_name
from gifts_d g left join variants v on g.family_name = v.variant
