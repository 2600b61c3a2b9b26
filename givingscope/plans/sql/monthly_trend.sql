-- over donor_chain
select cast(date_trunc('month', gift_ts) as date) as month,
       cast(sum(cast(amount as decimal(38, 10))) as double) as total_amount, count(*) as gifts,
       count(distinct family_name) as donors
from typed group by 1
