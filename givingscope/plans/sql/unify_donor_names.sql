with split as (
    select raw_name, split_part(raw_email, '@', 1) as part, payment_type, canonical_name
    from name_lookup where raw_email is not null
),
gather as (
    select distinct split_part(d.email, '@', 1) as part, l.canonical_name
    from donor_records d join name_lookup l on l.raw_email is null and d.family_name = l.canonical_name
    where split_part(d.email, '@', 1) <> ''
),
donors as (
    select family_name, email, coalesce((select min(canonical_name) from split s where s.raw_name = d.family_name
           and s.part <> '' and contains(d.email, s.part)), family_name) as name
    from donor_records d
),
gifts as (
    select family_name, coalesce((select min(canonical_name) from split s where s.raw_name = g.family_name
           and s.payment_type = g.currency_type), family_name) as name
    from gift_records g
),
variants as (
    select d.name, min(g.canonical_name) as person from donors d join gather g on contains(d.email, g.part)
    where d.name is not null group by d.name
),
lines as (
    select family_name, name, 1 as donor_line, 0 as gift_line from donors
    union all select family_name, name, 0, 1 from gifts
)
select family_name, coalesce(person, lines.name) as canonical_name, sum(donor_line) as donor_lines, sum(gift_line) as gift_lines
from lines left join variants on lines.name = variants.name group by 1, 2
