-- over donor_chain
select i.donor_id, b.state, b.country, b.monetary, b.frequency, b.donation_start_date,
       b.last_donation_date, b.mean_amount, b.med_amount, b.max_amount, b.min_amount, b.is_recurring, b.recency
from base b join ids i on b.family_name = i.family_name
