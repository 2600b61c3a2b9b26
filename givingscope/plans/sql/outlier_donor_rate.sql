-- over donor_chain
with outl as (
    select t.family_name, t.gift_ts, t.amount,
           t.amount < q.q1 - 1.5 * (q.q3 - q.q1) or t.amount > q.q3 + 1.5 * (q.q3 - q.q1) as is_outlier
    from typed t join (
        select family_name, quantile_cont(amount, 0.25) as q1, quantile_cont(amount, 0.75) as q3
        from typed where family_name is not null and amount is not null group by family_name
    ) q on t.family_name = q.family_name
    where t.amount is not null
)
, d as (select family_name, bool_or(is_outlier) as o from outl group by family_name),
c as (select count(*) as donors, count(*) filter (where o) as outlier_donors from d),
p as (select donors, outlier_donors, outlier_donors / donors as p from c),
m as (select *, coalesce(donors * p >= 10 and donors * (1 - p) >= 10, false) as conditions_met from p)
select donors, outlier_donors, p, conditions_met,
       case when conditions_met then 1.959963984540054 * sqrt(p * (1 - p) / donors) end as margin,
       case when conditions_met then p - 1.959963984540054 * sqrt(p * (1 - p) / donors) end as ci_low,
       case when conditions_met then p + 1.959963984540054 * sqrt(p * (1 - p) / donors) end as ci_high
from m
