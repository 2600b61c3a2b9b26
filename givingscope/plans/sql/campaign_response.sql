-- over donor_chain
select m.campaign, m.mails, m.opened, count(distinct c.family_name) as donors, count(c.campaign) as gifts,
       coalesce(cast(sum(cast(c.amount as decimal(38, 10))) as double), 0.0) as amount
from (
    select campaign, count(*) as mails, count(*) filter (where opened) as opened
    from (
        select campaign, lower(trim(email)) as address, bool_or(event = 'sent') as sent,
               bool_or(event = 'bounced') as bounced, bool_or(event = 'opened') as opened
        from mail_events group by all
    ) where address <> '' and sent and not bounced group by campaign
) m
left join (
    select g.family_name, g.amount,
        (select r.campaign from (
            select campaign, lower(trim(email)) as address, min(event_ts) filter (where event = 'sent') as sent,
                   bool_or(event = 'bounced') as bounced
            from mail_events group by all
        ) r where r.sent is not null and not r.bounced and r.address <> '' and r.address = g.address
            and r.sent at time zone 'UTC' <= g.gift_ts and g.gift_ts <= r.sent at time zone 'UTC' + interval 720 hour
        order by r.sent desc, r.campaign limit 1) as campaign
    from (
        select t.family_name, t.amount, t.gift_ts, lower(trim(d.email)) as address
        from typed t join dn d on t.family_name = d.family_name where t.amount > 0
    ) g
) c on m.campaign = c.campaign
group by m.campaign, m.mails, m.opened
