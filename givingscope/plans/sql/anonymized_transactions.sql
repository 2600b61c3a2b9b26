-- over donor_chain
with twi as (
    select i.donor_id, t.family_name, t.gift_ts, t.amount, t.currency_type, t.recurring
    from typed t join ids i on t.family_name = i.family_name
)
select donor_id, gift_ts, amount, currency_type, recurring from twi
