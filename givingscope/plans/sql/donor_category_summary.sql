-- over donor_chain
with counts as (
    select count(*) filter (where is_monthly) as m, count(*) filter (where is_recurring and not is_monthly) as r,
           count(*) filter (where not is_recurring) as o, count(*) as t from features
)
select 'Recurring Monthly' as category, m as donors, case when t > 0 then m / t end as share from counts
union all select 'Recurring Not Monthly', r, case when t > 0 then r / t end from counts
union all select 'One Time', o, case when t > 0 then o / t end from counts
union all select 'Totals', t, case when t > 0 then 1.0 end from counts
