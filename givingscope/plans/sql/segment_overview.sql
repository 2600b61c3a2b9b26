-- over donor_chain
select segment, count(*) as donors, cast(sum(cast(monetary as decimal(38, 10))) as double) as monetary
from seg group by segment
