-- over donor_chain
select family_name, email, city, state from dn
where family_name is not null and family_name not in (select family_name from tn where family_name is not null)
