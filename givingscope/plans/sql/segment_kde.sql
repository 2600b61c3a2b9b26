-- over donor_chain
with v as (select segment, log10(med_amount) as x from seg where med_amount > 0)
, st as (
    select segment, count(*) as n, stddev_samp(x) as s, min(x) as lo, max(x) as hi from v group by segment
),
tot as (select count(*) as total from v),
par as (
    select st.*, st.s * pow(st.n, -0.2) as h from st where st.n >= 2 and st.s > 0
),
grid as (
    select par.segment, r.point, par.lo - 3 * par.h + r.point * (par.hi - par.lo + 6 * par.h) / 199 as g, par.h, par.n
    from par, range(200) r(point)
)
select grid.segment, cast(grid.point as integer) as point, grid.g as log_amount,
       sum(exp(-0.5 * pow((grid.g - v.x) / grid.h, 2))) / (grid.n * grid.h * sqrt(2 * pi())) * grid.n / (select total from tot) as density
from grid join v on v.segment = grid.segment
group by grid.segment, grid.point, grid.g, grid.h, grid.n
