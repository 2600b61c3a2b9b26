select d.family_name, d.email, d.address_line_1, d.file_name from donor_records d
where d.address_line_1 in (
    select address_line_1 from donor_records where address_line_1 is not null group by address_line_1 having count(*) > 1)
