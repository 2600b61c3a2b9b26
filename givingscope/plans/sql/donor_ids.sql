-- over donor_chain
select donor_id, family_name from ids
