-- over donor_chain
with d as (select distinct trans_date, family_name, recurring, description, amount, currency_type, gift_ts from typed)
select cast(date_trunc('month', gift_ts) as date) as month, cast(sum(cast(amount as decimal(38, 10))) as double) as total_amount,
       count(*) as gifts
from d group by 1
