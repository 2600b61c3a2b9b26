-- over donor_chain
with long as (
    select family_name, 'recency' as feature, cast(recency as double) as value from features where is_monthly
    union all select family_name, 'frequency', cast(frequency as double) from features where is_monthly
    union all select family_name, 'monetary', monetary from features where is_monthly
),
fences as (
    select feature, quantile_cont(value, 0.25) as q1, quantile_cont(value, 0.5) as median, quantile_cont(value, 0.75) as q3
    from long where value is not null group by feature
),
f as (select *, q1 - 1.5 * (q3 - q1) as lo, q3 + 1.5 * (q3 - q1) as hi from fences)
select l.family_name, l.feature, l.value from long l join f on l.feature = f.feature
where l.value < f.lo or l.value > f.hi
