-- over donor_chain
with totals as (
    select family_name, year(gift_ts at time zone 'UTC') as year, round(sum(cast(amount as decimal(28, 10))), 2) as total
    from typed where family_name is not null and amount > 0 group by all
),
compared as (
    select y.year, f.first_year, b.total as amount_before, n.total as amount_now
    from (select family_name, min(year) as first_year from totals group by all) f
    cross join (select distinct unnest(range((select min(year) + 1 from totals), (select max(year) + 1 from totals))) as year) y
    left join totals b on b.family_name = f.family_name and b.year = y.year - 1
    left join totals n on n.family_name = f.family_name and n.year = y.year
    where b.total is not null or n.total is not null
)
select year,
       case when amount_now is null then 'lapsed' when first_year = year then 'new' when amount_before is null then 'recovered'
            when amount_now > amount_before then 'upgraded' when amount_now < amount_before then 'downgraded' else 'same' end as status,
       count(*) as donors, coalesce(sum(amount_before), 0) as amount_before, coalesce(sum(amount_now), 0) as amount_now,
       coalesce(sum(amount_now), 0) - coalesce(sum(amount_before), 0) as change
from compared group by 1, 2
