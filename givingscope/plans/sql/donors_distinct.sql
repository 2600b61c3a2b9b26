select distinct donor_type, family_name, email, address_line_1, address_line_2, city, state, postal_code, country from donor_records
