-- over donor_chain
select * from features
