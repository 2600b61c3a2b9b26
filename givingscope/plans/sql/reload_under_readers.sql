with loaded as (
    select file_name from stage_files s
    where exists (select 1 from load_manifest m where m.file_name = s.file_name and m.last_modified = s.last_modified)
),
lines as (
    select 'donors_raw' as table_name, file_name, family_name from donor_records
    union all
    select 'transactions_raw', file_name, family_name from gift_records
),
versions as (
    select t.table_name, r.reader, l.family_name, l.file_name
    from (values ('donors_raw'), ('transactions_raw')) t(table_name)
    cross join (values ('early'), ('late'), ('after_stop')) r(reader)
    left join lines l on l.table_name = t.table_name
        and case when r.reader = 'early' then l.file_name in (select file_name from loaded)
            else l.file_name in (select file_name from stage_files) end
)
select reader, table_name, count(file_name) as row_count, count(distinct family_name) as names
from versions group by reader, table_name
