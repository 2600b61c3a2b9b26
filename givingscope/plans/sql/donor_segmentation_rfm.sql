-- over donor_chain
select * from seg
