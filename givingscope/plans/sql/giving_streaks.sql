-- over donor_chain
select family_name, min(gift_ts) as run_start, max(gift_ts) as run_end, count(*) as gifts,
       cast(sum(cast(amount as decimal(38, 10))) as double) as amount, first(gap order by place) as pause_days,
       (epoch_us(timestamp '2026-01-01') - epoch_us(max(gift_ts))) // 86400000000 < 35 as is_open
from (
    select *, sum(case when gap is null or gap >= 35 then 1 else 0 end) over (partition by family_name order by place) as run
    from (
        select family_name, gift_ts, amount, row_number() over w as place,
               (epoch_us(gift_ts) - epoch_us(lag(gift_ts) over w)) // 86400000000 as gap
        from typed where family_name is not null and amount > 0
        window w as (partition by family_name order by gift_ts)
    )
)
group by family_name, run
