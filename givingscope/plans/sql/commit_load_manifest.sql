with new_files as (
    select s.stage, s.file_name, s.size_bytes, s.last_modified from stage_files s
    where not exists (select 1 from load_manifest m where m.file_name = s.file_name and m.last_modified = s.last_modified)
),
gate as (
    select count(*) filter (where stage = 'donors_stage') as new_donor_files,
           count(*) filter (where stage = 'transactions_stage') as new_gift_files
    from new_files
)
select file_name, last_modified, loaded_at from load_manifest
union all
select n.file_name, n.last_modified, timestamptz '2026-01-01 00:00:00+00' from new_files n, gate g
where g.new_donor_files > 0 and g.new_gift_files > 0
