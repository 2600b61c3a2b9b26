-- over donor_chain
with src as (select donor_type, family_name, email, address_line_1, address_line_2, city, state, postal_code, country from dn),
shared as (
    select * from src s
    where s.family_name in (select family_name from src where family_name is not null group by family_name having count(*) > 1)
       or s.email in (select email from src where email is not null group by email having count(*) > 1)
       or s.address_line_1 in (select address_line_1 from src where address_line_1 is not null group by address_line_1 having count(*) > 1)
)
select * from shared
