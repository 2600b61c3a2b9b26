-- over donor_chain
select family_name, gifts, median_recent_interval from mri
