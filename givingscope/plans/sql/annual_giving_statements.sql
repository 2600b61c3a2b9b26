-- over donor_chain
with once as (
    select distinct trans_date, family_name, recurring, description, amount, currency_type
    from gift_records where amount is not null
),
named as (
    select coalesce(p.canonical, n.canonical, g.family_name) as family_name, g.amount,
           cast(g.trans_date[1:4] as integer) as year
    from once g
    left join name_rule n on g.family_name = n.raw_name
    left join payment_rule p on g.family_name = p.raw_name and g.currency_type = p.payment_type
    where g.trans_date in (select trans_date from gift_records where trans_date[20:20] in ('+', '-')
                           and try_strptime(trans_date, '%Y-%m-%dT%H:%M:%S%z') is not null)
),
years as (
    select family_name, year, count(*) filter (where amount > 0) as gifts,
           round(coalesce(sum(cast(amount as decimal(28, 10))) filter (where amount > 0), 0), 2) as given,
           round(coalesce(-sum(cast(amount as decimal(28, 10))) filter (where amount < 0), 0), 2) as refunded,
           round(sum(cast(amount as decimal(28, 10))), 2) as net
    from named where family_name is not null group by all
)
select y.family_name, year, gifts, given, refunded, net,
       email, address_line_1, address_line_2, city, state, postal_code, country
from years y left join dn on y.family_name = dn.family_name
