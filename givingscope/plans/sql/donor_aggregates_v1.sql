with clean as (
    select cast(strptime(substr(trans_date, 1, 19), '%Y-%m-%dT%H:%M:%S') as timestamp) as gift_time,
           family_name as donor_name, amount, currency_type, recurring
    from (
    select * from (
        select *, case when regexp_full_match(trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') then timezone('UTC', try_strptime(trans_date, '%Y-%m-%dT%H:%M:%S%z')) end as gift_ts from gift_records
    ) where gift_ts is not null
) where amount > 0
)
select donor_name,
       cast(sum(cast(amount as decimal(38, 10))) as double) as monetary, count(*) as frequency,
       min(gift_time) as donation_start_date, max(gift_time) as last_donation_date,
       cast(avg(cast(amount as decimal(38, 10))) as double) as mean_amount, median(amount) as med_amount,
       max(amount) as max_amount, min(amount) as min_amount, count(*) > 1 as is_recurring,
       cast(floor((epoch_us(timestamp '2026-01-01 00:00:00') - epoch_us(max(gift_time))) / 86400000000.0) as integer) as recency
from clean where donor_name is not null group by donor_name
