select d.family_name, d.email, d.address_line_1, d.file_name from donor_records d
where d.email is not null and lower(d.email) in (
    select lower(email) from donor_records where email is not null group by lower(email) having count(*) > 1)
