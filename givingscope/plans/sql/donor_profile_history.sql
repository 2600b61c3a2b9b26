with rules as (select distinct raw_name, canonical_name, raw_email from name_lookup),
lines as (
    select coalesce(
               (select min(canonical_name) from rules r where r.raw_email = d.email),
               (select min(canonical_name) from rules r where r.raw_name = d.family_name and r.raw_email is null),
               d.family_name) as name, d.*, s.last_modified
    from donor_records d join stage_files s on d.file_name = s.file_name
),
profiles as (
    select *, lag(row(donor_type, email, address_line_1, address_line_2, city, state, postal_code, country)) over w as before,
           row_number() over w as place
    from (
        select *, row_number() over (
            partition by name, last_modified
            order by email asc nulls last, address_line_1 asc nulls last, city asc nulls last, state asc nulls last,
                     postal_code asc nulls last, donor_type asc nulls last, address_line_2 asc nulls last, country asc nulls last) as rn
        from lines where name is not null
    ) where rn = 1
    window w as (partition by name order by last_modified)
)
select name as family_name, last_modified as valid_from,
       lead(last_modified) over (partition by name order by last_modified) as valid_to,
       donor_type, email, address_line_1, address_line_2, city, state, postal_code, country
from profiles
where place = 1 or row(donor_type, email, address_line_1, address_line_2, city, state, postal_code, country) is distinct from before
