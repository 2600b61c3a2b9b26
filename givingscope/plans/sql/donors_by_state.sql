-- over donor_chain
select state, count(*) as donors from base where state is not null and family_name is not null group by state
