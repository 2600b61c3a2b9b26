-- over donor_chain
select family_name,
       count(*) filter (where amount < 0) as refunds,
       cast(sum(cast(-amount as decimal(38, 10))) filter (where amount < 0) as double) as refunded,
       coalesce(cast(sum(cast(amount as decimal(38, 10))) filter (where amount > 0) as double), 0.0) as gross,
       cast(sum(cast(amount as decimal(38, 10))) as double) as net,
       max(gift_ts) filter (where amount < 0) as last_refund
from typed where family_name is not null group by family_name having count(*) filter (where amount < 0) > 0
