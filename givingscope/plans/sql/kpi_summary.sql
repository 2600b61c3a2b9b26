-- over donor_chain
select (select count(*) from seg) as donors,
       (select count(*) from seg where is_monthly) as monthly_donors,
       (select cast(sum(cast(monetary as decimal(38, 10))) as double) from seg) as total_donations,
       (select median(amount) from typed where amount > 0) as median_gift,
       (select case when count(*) filter (where is_monthly) > 0
                    then count(*) filter (where segment = 'churned') / count(*) filter (where is_monthly) end from seg) as churn_rate
