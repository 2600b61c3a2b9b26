with recursive
edges as (
    select raw_name as src, min(canonical_name) as dst
    from (select distinct raw_name, canonical_name from name_lookup where raw_email is null and payment_type is null)
    where raw_name is not null and canonical_name is not null
    group by raw_name
),
walk(start, node, hops, path) as (
    select src, dst, 1, [src, dst] from edges
    union all
    select w.start, e.dst, w.hops + 1, list_append(w.path, e.dst)
    from walk w join edges e on w.node = e.src
    where not list_contains(list_slice(w.path, 1, len(w.path) - 1), w.node)
),
ends as (
    select start, node, hops, path,
           list_contains(list_slice(path, 1, len(path) - 1), node) as repeated
    from walk
),
finished as (
    select e.start as raw_name, e.node as final_name, e.hops
    from ends e where not e.repeated and e.node not in (select src from edges)
),
looped as (
    select e.start as raw_name,
           list_min(list_slice(e.path, list_position(e.path, e.node), len(e.path) - 1)) as final_name,
           e.hops
    from ends e where e.repeated
)
select raw_name, final_name, cast(hops as integer) as hops from finished
union all
select raw_name, final_name, cast(hops as integer) from looped
