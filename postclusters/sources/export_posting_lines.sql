-- export_posting_lines: reference result over the tables registered as views.
select concat_ws(',', coalesce(cast(posting_type as varchar), ''), coalesce(cast(id as varchar), ''),
       coalesce(cast(accepted_answer_id as varchar), ''), coalesce(cast(parent_id as varchar), ''),
       coalesce(cast(score as varchar), ''), coalesce(tag, '')) as value
from posts
