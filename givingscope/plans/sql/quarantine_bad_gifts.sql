select * from (
    select case when trans_date is null or trim(trans_date) = '' then 'missing_date'
                when not regexp_full_match(trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') or timezone('UTC', try_strptime(trans_date, '%Y-%m-%dT%H:%M:%S%z')) is null then 'bad_date'
                when amount is null then 'missing_amount' end as reason,
           trans_date, family_name, amount, file_name
    from gift_records
) where reason is not null
