-- over donor_chain
with monthly as (select * from features where is_monthly)
select 'frequency' as feature, count(*) as donors,
       quantile_cont(cast(frequency as double), 0.25) as q1, quantile_cont(cast(frequency as double), 0.5) as q2,
       quantile_cont(cast(frequency as double), 0.75) as q3
from monthly having count(*) > 0
union all
select 'monetary', count(*), quantile_cont(monetary, 0.25), quantile_cont(monetary, 0.5), quantile_cont(monetary, 0.75)
from monthly having count(*) > 0
