-- over donor_chain
select family_name, gift_ts, gap_days from gap_rows
