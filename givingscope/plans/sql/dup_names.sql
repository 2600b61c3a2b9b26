select d.family_name, d.email, d.address_line_1, d.state, d.file_name from donor_records d
join (select lower(family_name) as k from donor_records group by lower(family_name) having count(*) > 1) r
  on lower(d.family_name) is not distinct from r.k
