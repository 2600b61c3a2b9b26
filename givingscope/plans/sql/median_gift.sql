-- over donor_chain
with pos as (select amount from typed where amount > 0)
select count(*) as gifts, median(amount) as median_amount, pow(10, median(log10(amount))) as median_log_gift from pos
