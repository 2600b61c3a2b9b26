with clean as (
    select cast(strptime(substr(trans_date, 1, 19), '%Y-%m-%dT%H:%M:%S') as timestamp) as gift_time,
           family_name as donor_name, amount, currency_type, recurring
    from (
    select * from (
        select *, case when regexp_full_match(trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') then timezone('UTC', try_strptime(trans_date, '%Y-%m-%dT%H:%M:%S%z')) end as gift_ts from gift_records
    ) where gift_ts is not null
) where amount > 0
)
select * from clean
