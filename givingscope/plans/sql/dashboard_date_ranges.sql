-- over donor_chain
select r.first_month, r.last_month, g.segment, cast(sum(cast(amount as decimal(38, 10))) as double) as total_amount,
       count(*) as gifts, count(distinct family_name) as donors
from (
    select a.m as first_month, b.m as last_month
    from (select cast(unnest(generate_series(date '2019-01-01', date '2025-12-01', interval 1 month)) as date) as m) a
    join (select cast(unnest(generate_series(date '2019-01-01', date '2025-12-01', interval 1 month)) as date) as m) b on a.m <= b.m
) r
join (
    select t.family_name, t.amount, cast(date_trunc('month', t.gift_ts) as date) as month, unnest(['all', s.segment]) as segment
    from typed t join seg s on t.family_name = s.family_name
) g on g.month between r.first_month and r.last_month
group by all
