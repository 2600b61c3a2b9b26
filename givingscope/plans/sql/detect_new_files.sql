with new_files as (
    select s.stage, s.file_name, s.size_bytes, s.last_modified from stage_files s
    where not exists (select 1 from load_manifest m where m.file_name = s.file_name and m.last_modified = s.last_modified)
)
select * from new_files
