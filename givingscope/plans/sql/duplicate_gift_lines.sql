select trans_date, family_name, recurring, description, amount, currency_type,
       count(*) as copies, count(distinct file_name) as files, min(file_name) as first_file, max(file_name) as last_file
from gift_records group by all having count(*) > 1
