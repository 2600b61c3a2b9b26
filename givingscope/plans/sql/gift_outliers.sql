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
select * from outl
