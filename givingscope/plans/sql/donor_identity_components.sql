with recursive
named as (select family_name, lower(trim(email)) as ekey, address_line_1 from donor_records where family_name is not null),
links as (
    select a.family_name as u, b.family_name as v from named a join named b on a.ekey = b.ekey
    where a.ekey is not null and a.ekey <> '' and a.family_name <> b.family_name
    union
    select a.family_name, b.family_name from named a join named b on a.address_line_1 = b.address_line_1
    where a.family_name <> b.family_name
),
reach(u, v) as (
    select family_name, family_name from named
    union
    select r.u, l.v from reach r join links l on r.v = l.u
),
comp as (select u as family_name, min(v) as component_name from reach group by u)
select family_name, component_name, count(*) over (partition by component_name) as component_size from comp
