-- over donor_chain
with pos as (select amount from typed where amount > 0)
, v as (select log10(amount) as x from pos)
, st as (
    select count(*) as n, stddev_samp(x) as s, min(x) as lo, max(x) as hi from v group by ()
),
tot as (select count(*) as total from v),
par as (
    select st.*, st.s * pow(st.n, -0.2) as h from st where st.n >= 2 and st.s > 0
),
grid as (
    select r.point, par.lo - 3 * par.h + r.point * (par.hi - par.lo + 6 * par.h) / 199 as g, par.h, par.n
    from par, range(200) r(point)
)
select cast(grid.point as integer) as point, grid.g as log_amount,
       sum(exp(-0.5 * pow((grid.g - v.x) / grid.h, 2))) / (grid.n * grid.h * sqrt(2 * pi())) as density
from grid join v on true
group by grid.point, grid.g, grid.h, grid.n
