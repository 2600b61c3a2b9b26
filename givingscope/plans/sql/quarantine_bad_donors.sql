select case when family_name is null then 'missing_name' else 'blank_name' end as reason,
       family_name, email, address_line_1, file_name
from donor_records where family_name is null or trim(family_name) = ''
