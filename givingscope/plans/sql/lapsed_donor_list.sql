-- over donor_chain
select family_name, email, segment, last_donation_date, recency, monetary, median_recent_interval
from seg where segment in ('lapsed', 'churned') and family_name is not null
