-- over donor_chain
with best as (
    select d.family_name, max(r.rule_no) as rule_no
    from dn d join location_hints r on contains(d.family_name, r.keyword)
    group by d.family_name
)
select d.family_name,
       coalesce(r.city, d.city) as city, case when r.rule_no is null then d.state else r.state end as state,
       case when r.rule_no is null then d.country else r.country end as country, b.rule_no
from dn d left join best b on d.family_name = b.family_name
left join location_hints r on r.rule_no = b.rule_no
