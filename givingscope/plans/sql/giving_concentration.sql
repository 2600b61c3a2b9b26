-- over donor_chain
select year, max(n) as donors, max(whole) / 100.0 as amount, min(place) filter (where 2 * so_far >= whole) as half_donors,
       min(so_far) filter (where place = (n + 99) // 100) / max(whole) as top_1_share,
       min(so_far) filter (where place = (n + 9) // 10) / max(whole) as top_10_share
from (
    select year, row_number() over w as place, cast(sum(total) over w as double) as so_far,
           count(*) over (partition by year) as n, cast(sum(total) over (partition by year) as double) as whole
    from (
        select family_name, cast(year(gift_ts) as integer) as year, cast(round(sum(cast(amount as decimal(38, 10))), 2) * 100 as hugeint) as total
        from typed where family_name is not null and amount > 0 group by all
    ) where total > 0
    window w as (partition by year order by total desc, family_name rows unbounded preceding)
)
group by year
