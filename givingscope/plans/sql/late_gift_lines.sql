with typed as (
    select * from (
        select *, case when regexp_full_match(trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') then timezone('UTC', try_strptime(trans_date, '%Y-%m-%dT%H:%M:%S%z')) end as gift_ts from gift_records
    ) where gift_ts is not null
)
, lagged as (
    select regexp_extract(file_name, 'gift_export_([0-9]{6})[0-9]{2}_', 1) as export_month,
           cast(substr(trans_date, 1, 4) as integer) * 12 + cast(substr(trans_date, 6, 2) as integer) as gm
    from typed
)
select export_month,
       cast((cast(substr(export_month, 1, 4) as integer) * 12 + cast(substr(export_month, 5, 2) as integer)) - gm as integer) as lag_months,
       count(*) as lines
from lagged where export_month <> ''
group by all having lag_months > 0
