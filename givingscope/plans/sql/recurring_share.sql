-- over donor_chain
select is_recurring, count(*) as donors, count(*) / sum(count(*)) over () as share
from base group by is_recurring
