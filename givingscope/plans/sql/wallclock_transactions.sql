with typed as (
    select * from (
        select *, case when regexp_full_match(trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') then timezone('UTC', try_strptime(trans_date, '%Y-%m-%dT%H:%M:%S%z')) end as gift_ts from gift_records
    ) where gift_ts is not null
)
select cast(strptime(substr(trans_date, 1, 19), '%Y-%m-%dT%H:%M:%S') as timestamp) as local_time,
       gift_ts as utc_time,
       cast((case when substr(trans_date, 20, 1) = '-' then -1 else 1 end)
            * (cast(substr(trans_date, 21, 2) as integer) * 60 + cast(substr(trans_date, 24, 2) as integer)) as integer) as offset_minutes,
       cast(date_diff('day', cast(strptime(substr(trans_date, 1, 10), '%Y-%m-%d') as date), cast(gift_ts as date)) as integer) as calendar_shift,
       family_name, amount
from typed
