select 'donor_records' as table_name, (select count(*) from donor_records) as row_count, (select count(*) from (select distinct * from donor_records)) as distinct_rows
union all
select 'gift_records' as table_name, (select count(*) from gift_records) as row_count, (select count(*) from (select distinct * from gift_records)) as distinct_rows
union all
select 'name_lookup' as table_name, (select count(*) from name_lookup) as row_count, (select count(*) from (select distinct * from name_lookup)) as distinct_rows
union all
select 'location_hints' as table_name, (select count(*) from location_hints) as row_count, (select count(*) from (select distinct * from location_hints)) as distinct_rows
union all
select 'stage_files' as table_name, (select count(*) from stage_files) as row_count, (select count(*) from (select distinct * from stage_files)) as distinct_rows
union all
select 'load_manifest' as table_name, (select count(*) from load_manifest) as row_count, (select count(*) from (select distinct * from load_manifest)) as distinct_rows
