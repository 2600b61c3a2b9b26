-- over donor_chain
with g as (
    select distinct family_name, year(gift_ts) as year from typed where family_name is not null and amount > 0
),
cohort as (select family_name, min(year) as cohort_year from g group by family_name),
sizes as (select cohort_year, count(*) as cohort_donors from cohort group by cohort_year),
grid as (select s.cohort_year, s.cohort_donors, y.year
         from sizes s, (select max(year) as last_year from g) m, range(s.cohort_year, m.last_year + 1) y(year)),
act as (select c.cohort_year, g.year, count(*) as active_donors from g join cohort c using (family_name) group by all)
select cast(grid.cohort_year as integer) as cohort_year, cast(grid.year as integer) as year, grid.cohort_donors,
       coalesce(act.active_donors, 0) as active_donors, coalesce(act.active_donors, 0) / grid.cohort_donors as retention
from grid left join act on grid.cohort_year = act.cohort_year and grid.year = act.year
