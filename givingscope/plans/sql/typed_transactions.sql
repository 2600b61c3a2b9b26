with typed as (
    select * from (
        select *, case when regexp_full_match(trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') then timezone('UTC', try_strptime(trans_date, '%Y-%m-%dT%H:%M:%S%z')) end as gift_ts from gift_records
    ) where gift_ts is not null
)
select gift_ts, family_name, recurring, description, amount, currency_type, file_name from typed
