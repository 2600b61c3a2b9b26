-- over donor_chain
select d.state, cast(sum(cast(t.amount as decimal(38, 10))) as double) as total_amount, count(*) as gifts
from typed t join dn d on t.family_name = d.family_name
where d.state is not null group by d.state order by total_amount desc nulls last, d.state
