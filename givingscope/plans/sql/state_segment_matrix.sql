-- over donor_chain
select state,
       count(*) filter (where segment = 'champions') as champions,
       count(*) filter (where segment = 'loyal_donors') as loyal_donors,
       count(*) filter (where segment = 'big_spenders') as big_spenders,
       count(*) filter (where segment = 'other') as other,
       count(*) filter (where segment = 'lapsed') as lapsed,
       count(*) filter (where segment = 'churned') as churned,
       count(*) filter (where segment = 'rec_not_monthly') as rec_not_monthly,
       count(*) filter (where segment = 'one_time') as one_time
from seg where state in ('AZ', 'TX', 'CO') group by state
