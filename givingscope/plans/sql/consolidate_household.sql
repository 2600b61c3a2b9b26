with
names as (select distinct family_name from donor_records where family_name is not null),
addr as (select distinct family_name, address_line_1 from donor_records where family_name is not null and address_line_1 is not null),
hh as (
    select n.family_name, least(n.family_name, coalesce(min(b.family_name), n.family_name)) as household_name
    from names n
    left join addr a on a.family_name = n.family_name
    left join addr b on b.address_line_1 = a.address_line_1
    group by n.family_name
),
lines as (select h.household_name, count(*) as lines, sum(cast(g.amount as decimal(38, 10))) as amount
          from gift_records g join hh h on g.family_name = h.family_name group by h.household_name)
select h.family_name, h.household_name, coalesce(l.lines, 0) as household_gifts, cast(l.amount as double) as household_amount
from hh h left join lines l on h.household_name = l.household_name
