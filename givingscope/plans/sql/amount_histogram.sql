-- over donor_chain
with pos as (select amount from typed where amount > 0)
, v as (select log10(amount) as x from pos),
b as (select min(x) as lo, (max(x) - min(x)) / 20 as w, count(*) as n from v),
binned as (
    select case when b.w > 0 then least(cast(floor((v.x - b.lo) / b.w) as integer), 19) else 0 end as bin
    from v, b
),
counts as (select bin, count(*) as gifts from binned group by bin)
select cast(r.bin as integer) as bin, b.lo + r.bin * b.w as lower, b.lo + (r.bin + 1) * b.w as upper,
       coalesce(c.gifts, 0) as gifts,
       case when b.w > 0 then coalesce(c.gifts, 0) / (b.n * b.w) end as density
from b, range(20) r(bin) left join counts c on c.bin = r.bin
