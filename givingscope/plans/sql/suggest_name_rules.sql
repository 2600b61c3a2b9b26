-- over donor_chain
with known as (
    select distinct family_name, array_to_string(list_sort(string_split_regex(trim(regexp_replace(lower(family_name), '[\s,.]+', ' ', 'g')), ' ')), ' ') as form
    from dn where family_name is not null
),
unplaced as (
    select family_name, count(*) as gifts,
           array_to_string(list_sort(string_split_regex(trim(regexp_replace(lower(family_name), '[\s,.]+', ' ', 'g')), ' ')), ' ') as form
    from tn where family_name is not null and family_name not in (select family_name from known) group by family_name
)
select u.family_name as raw_name, k.family_name as canonical_name, levenshtein(u.form, k.form) as edits, gifts
from unplaced u join known k on levenshtein(u.form, k.form) <= 1
where u.form <> '' and k.form <> ''
