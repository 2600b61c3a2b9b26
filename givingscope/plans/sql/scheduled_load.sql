-- over donor_chain
with new_files as (
    select * from stage_files s
    where not exists (select 1 from load_manifest m where m.file_name = s.file_name and m.last_modified = s.last_modified)
),
listed_gifts as (
    select count(*) as n from gift_records where file_name in (select file_name from stage_files where stage = 'transactions_stage')
),
listed_donors as (
    select coalesce(e.canonical, n.canonical, d.family_name) as name, d.*
    from donor_records d
    left join name_rule n on d.family_name = n.raw_name
    left join email_rule e on d.email = e.raw_email
    where file_name in (select file_name from stage_files where stage = 'donors_stage')
),
profiles as (
    select name, email, address_line_1 from listed_donors
    qualify row_number() over (partition by name order by email nulls last, address_line_1 nulls last) = 1
),
counts as (
    select 'donors_raw' as table_name, (select count(*) from listed_donors) as row_count
    union all select 'transactions_raw', (select n from listed_gifts)
    union all select 'donors_norm', (select count(*) from profiles)
    union all select 'transactions_norm', (select n from listed_gifts)
    union all select 'donors_duplicates', (select count(*) from (
        select count(*) over (partition by email) as e, count(*) over (partition by address_line_1) as a, email, address_line_1 from profiles)
        where (email is not null and e > 1) or (address_line_1 is not null and a > 1))
    union all select 'load_manifest', (select count(*) from load_manifest) + (select count(*) from new_files)
)
select * from counts where (select count(distinct stage) from new_files) = 2
