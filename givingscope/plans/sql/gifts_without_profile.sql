-- over donor_chain
select family_name, count(*) as gifts,
       cast(sum(cast(amount as decimal(38, 10))) as double) as total_amount
from tn where family_name is not null and family_name not in (select family_name from dn where family_name is not null)
group by family_name
