-- over donor_chain
select segment, count(*) as donors, cast(avg(cast(med_amount as decimal(38, 10))) as double) as mean_median_gift,
       min(med_amount) as min_median_gift, max(med_amount) as max_median_gift
from seg group by segment
