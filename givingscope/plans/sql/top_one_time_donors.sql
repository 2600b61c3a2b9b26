-- over donor_chain
select cast(row_number() over (order by b.monetary desc, b.family_name) as integer) as rank,
       i.donor_id, b.monetary, b.recency
from base b join ids i on b.family_name = i.family_name
where not b.is_recurring and b.monetary is not null
order by b.monetary desc, b.family_name limit 10
