-- over donor_chain
with chosen as (
    select * from typed
    where cast(gift_ts as date) between date '2023-01-01' and date '2024-12-31'
      and family_name in (select family_name from seg where segment in ('champions', 'loyal_donors') and family_name is not null)
)
select cast(date_trunc('month', gift_ts) as date) as month,
       cast(sum(cast(amount as decimal(38, 10))) as double) as total_amount, count(*) as gifts,
       count(distinct family_name) as donors
from chosen group by 1
