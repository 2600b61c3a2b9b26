with payment_rule as (
    select raw_name, payment_type, min(canonical_name) as canonical
    from name_lookup where raw_name is not null and payment_type is not null
    group by raw_name, payment_type
)
select g.trans_date, coalesce(r.canonical, g.family_name) as family_name, g.recurring, g.description,
       g.amount, g.currency_type, g.file_name
from gift_records g
left join payment_rule r on g.family_name = r.raw_name and g.currency_type = r.payment_type
