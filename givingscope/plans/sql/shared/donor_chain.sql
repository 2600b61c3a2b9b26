rules as (
    select distinct raw_name, canonical_name, reason, raw_email, payment_type from name_lookup
),
name_rule as (
    select raw_name, min(canonical_name) as canonical
    from rules where raw_email is null and raw_name is not null group by raw_name
),
email_rule as (
    select raw_email, min(canonical_name) as canonical
    from rules where raw_email is not null group by raw_email
),
payment_rule as (
    select raw_name, payment_type, min(canonical_name) as canonical
    from rules where payment_type is not null and raw_name is not null group by raw_name, payment_type
),
tn as (
    select g.trans_date, coalesce(p.canonical, n.canonical, g.family_name) as family_name,
           g.recurring, g.description, g.amount, g.currency_type, g.file_name
    from gift_records g
    left join name_rule n on g.family_name = n.raw_name
    left join payment_rule p on g.family_name = p.raw_name and g.currency_type = p.payment_type
),
typed as (
    select * from (
        select *, case when regexp_full_match(trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') then timezone('UTC', try_strptime(trans_date, '%Y-%m-%dT%H:%M:%S%z')) end as gift_ts from tn
    ) where gift_ts is not null
),
dn_lines as (
    select d.donor_type, coalesce(e.canonical, n.canonical, d.family_name) as family_name, d.email,
           d.address_line_1, d.address_line_2, d.city, d.state, d.postal_code, d.country
    from donor_records d
    left join name_rule n on d.family_name = n.raw_name
    left join email_rule e on d.email = e.raw_email
),
dn as (
    select donor_type, family_name, email, address_line_1, address_line_2, city, state, postal_code, country
    from (
        select *, row_number() over (
            partition by family_name
            order by email asc nulls last, address_line_1 asc nulls last, city asc nulls last,
                     state asc nulls last, postal_code asc nulls last, donor_type asc nulls last,
                     address_line_2 asc nulls last, country asc nulls last) as rn
        from dn_lines
    ) where rn = 1
),
agg as (
    select family_name,
           cast(sum(cast(amount as decimal(38, 10))) as double) as monetary,
           count(amount) as frequency,
           min(gift_ts) as donation_start_date,
           max(gift_ts) as last_donation_date,
           case when count(amount) > 0 then cast(sign(sum(cast(round(amount * 100) as hugeint))) * ((2 * abs(sum(cast(round(amount * 100) as hugeint))) + count(amount)) // (2 * count(amount))) as double) / 100.0 end as mean_amount,
           median(amount) as med_amount,
           max(amount) as max_amount,
           min(amount) as min_amount
    from typed group by family_name
),
base as (
    select a.family_name, d.donor_type, d.email, d.address_line_1, d.address_line_2, d.city, d.state,
           d.postal_code, d.country, a.monetary, a.frequency, a.donation_start_date, a.last_donation_date,
           a.mean_amount, a.med_amount, a.max_amount, a.min_amount,
           a.frequency > 1 as is_recurring,
           cast(date_diff('day', cast(a.last_donation_date as date), date '2026-01-01') as integer) as recency
    from agg a left join dn d on a.family_name = d.family_name
),
gap_rows as (
    select family_name, gift_ts,
           (epoch_us(gift_ts) - epoch_us(lag(gift_ts) over w)) // 86400000000 as gap_days,
           count(*) over (partition by family_name) - row_number() over w as pos_from_end
    from typed where family_name is not null
    window w as (partition by family_name order by gift_ts)
),
mri as (
    select family_name, count(*) as gifts,
           median(gap_days) filter (where pos_from_end < 3) as median_recent_interval
    from gap_rows group by family_name
),
features as (
    select b.*, m.median_recent_interval,
           coalesce(b.is_recurring and m.median_recent_interval < 35, false) as is_monthly
    from base b left join mri m on b.family_name = m.family_name
),
bins as (
    select quantile_cont(cast(frequency as double), [0.25, 0.5, 0.75]) as fq,
           quantile_cont(monetary, [0.25, 0.5, 0.75]) as mq
    from features where is_monthly
),
scored as (
    select f.*,
        case when is_monthly then
            case when recency >= 120 then 1 when recency < 1.5 * median_recent_interval then 3 else 2 end
        end as r_score,
        case when is_monthly then
            case when frequency < 0 then null when frequency <= fq[1] then 1 when frequency <= fq[2] then 2
                 when frequency <= fq[3] then 3 else 4 end
        end as f_score,
        case when is_monthly then
            case when monetary < 0 or monetary is null then null when monetary <= mq[1] then 1
                 when monetary <= mq[2] then 2 when monetary <= mq[3] then 3 else 4 end
        end as m_score
    from features f cross join bins
),
strings as (
    select *, case when is_monthly then
        coalesce(cast(r_score as varchar), 'nan') || coalesce(cast(f_score as varchar), 'nan')
        || coalesce(cast(m_score as varchar), 'nan') end as rfm_score
    from scored
),
seg as (
    select family_name, donor_type, email, address_line_1, address_line_2, city, state, postal_code, country,
           monetary, frequency, donation_start_date, last_donation_date, mean_amount, med_amount, max_amount,
           min_amount, is_recurring, recency, median_recent_interval, is_monthly,
           case when not is_recurring then 'one_time'
                when not is_monthly then 'rec_not_monthly'
                when regexp_full_match(rfm_score, '2[1-4][1-4]') then 'lapsed'
                when regexp_full_match(rfm_score, '1[1-4][1-4]') then 'churned'
                when regexp_full_match(rfm_score, '3[1-2]4') then 'big_spenders'
                when regexp_full_match(rfm_score, '3[3-4][1-3]') then 'loyal_donors'
                when regexp_full_match(rfm_score, '344') then 'champions'
                else 'other' end as segment,
           r_score, f_score, m_score, rfm_score
    from strings
),
ids as (
    select 'D' || cast(row_number() over (order by family_name) - 1 as varchar) as donor_id, family_name
    from base where family_name is not null
)
