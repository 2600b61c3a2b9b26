-- over donor_chain
select family_name, count(*) as rows from base where family_name is not null group by family_name having count(*) > 1
