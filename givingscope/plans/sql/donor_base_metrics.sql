-- over donor_chain
select * from base
