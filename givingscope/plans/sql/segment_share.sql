-- over donor_chain
with ov as (
    select segment, count(*) as donors, sum(cast(monetary as decimal(38, 10))) as monetary from seg group by segment
)
select segment, donors, donors / sum(donors) over () as donor_share,
       case when sum(monetary) over () <> 0 then cast(monetary as double) / cast(sum(monetary) over () as double) end as volume_share
from ov
