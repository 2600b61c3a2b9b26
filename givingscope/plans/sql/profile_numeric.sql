-- over donor_chain
select 'monetary' as column_name, count(monetary) as count, avg(cast(monetary as double)) as mean, stddev_samp(cast(monetary as double)) as std,
       cast(min(monetary) as double) as min, quantile_cont(cast(monetary as double), 0.25) as p25, quantile_cont(cast(monetary as double), 0.5) as p50,
       quantile_cont(cast(monetary as double), 0.75) as p75, cast(max(monetary) as double) as max from base
union all
select 'frequency' as column_name, count(frequency) as count, avg(cast(frequency as double)) as mean, stddev_samp(cast(frequency as double)) as std,
       cast(min(frequency) as double) as min, quantile_cont(cast(frequency as double), 0.25) as p25, quantile_cont(cast(frequency as double), 0.5) as p50,
       quantile_cont(cast(frequency as double), 0.75) as p75, cast(max(frequency) as double) as max from base
union all
select 'mean_amount' as column_name, count(mean_amount) as count, avg(cast(mean_amount as double)) as mean, stddev_samp(cast(mean_amount as double)) as std,
       cast(min(mean_amount) as double) as min, quantile_cont(cast(mean_amount as double), 0.25) as p25, quantile_cont(cast(mean_amount as double), 0.5) as p50,
       quantile_cont(cast(mean_amount as double), 0.75) as p75, cast(max(mean_amount) as double) as max from base
union all
select 'med_amount' as column_name, count(med_amount) as count, avg(cast(med_amount as double)) as mean, stddev_samp(cast(med_amount as double)) as std,
       cast(min(med_amount) as double) as min, quantile_cont(cast(med_amount as double), 0.25) as p25, quantile_cont(cast(med_amount as double), 0.5) as p50,
       quantile_cont(cast(med_amount as double), 0.75) as p75, cast(max(med_amount) as double) as max from base
union all
select 'max_amount' as column_name, count(max_amount) as count, avg(cast(max_amount as double)) as mean, stddev_samp(cast(max_amount as double)) as std,
       cast(min(max_amount) as double) as min, quantile_cont(cast(max_amount as double), 0.25) as p25, quantile_cont(cast(max_amount as double), 0.5) as p50,
       quantile_cont(cast(max_amount as double), 0.75) as p75, cast(max(max_amount) as double) as max from base
union all
select 'min_amount' as column_name, count(min_amount) as count, avg(cast(min_amount as double)) as mean, stddev_samp(cast(min_amount as double)) as std,
       cast(min(min_amount) as double) as min, quantile_cont(cast(min_amount as double), 0.25) as p25, quantile_cont(cast(min_amount as double), 0.5) as p50,
       quantile_cont(cast(min_amount as double), 0.75) as p75, cast(max(min_amount) as double) as max from base
union all
select 'recency' as column_name, count(recency) as count, avg(cast(recency as double)) as mean, stddev_samp(cast(recency as double)) as std,
       cast(min(recency) as double) as min, quantile_cont(cast(recency as double), 0.25) as p25, quantile_cont(cast(recency as double), 0.5) as p50,
       quantile_cont(cast(recency as double), 0.75) as p75, cast(max(recency) as double) as max from base
