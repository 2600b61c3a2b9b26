-- over donor_chain
select family_name, last_donation_date, recency as recency_calendar,
       cast(floor((epoch_us(timestamp '2026-01-01 00:00:00') - epoch_us(last_donation_date)) / 86400000000.0) as integer) as recency_elapsed,
       recency <> cast(floor((epoch_us(timestamp '2026-01-01 00:00:00') - epoch_us(last_donation_date)) / 86400000000.0) as integer) as differs
from base where family_name is not null
