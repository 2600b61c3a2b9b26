with typed as (
    select * from (
        select *, case when regexp_full_match(trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') then timezone('UTC', try_strptime(trans_date, '%Y-%m-%dT%H:%M:%S%z')) end as gift_ts from gift_records
    ) where gift_ts is not null
),
agg as (
    select family_name,
           cast(sum(cast(amount as decimal(38, 10))) as double) as monetary,
           count(amount) as frequency,
           min(gift_ts) as donation_start_date,
           max(gift_ts) as last_donation_date,
           case when count(amount) > 0 then cast(sign(sum(cast(round(amount * 100) as hugeint))) * ((2 * abs(sum(cast(round(amount * 100) as hugeint))) + count(amount)) // (2 * count(amount))) as double) / 100.0 end as mean_amount,
           median(amount) as med_amount,
           max(amount) as max_amount,
           min(amount) as min_amount
    from typed where family_name is not null group by family_name
)
select family_name, monetary, frequency, donation_start_date as first_gift, last_donation_date as last_gift,
       mean_amount, med_amount, max_amount, min_amount from agg
