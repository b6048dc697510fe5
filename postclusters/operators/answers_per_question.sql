-- answers_per_question: reference result over the tables registered as views.
with q as (select distinct id from posts where posting_type = 1),
a as (select parent_id, count(*) as n, count(distinct id) as d from posts where posting_type = 2 and parent_id is not null group by parent_id)
select q.id as question_id, coalesce(a.n, 0) as n_answers, coalesce(a.d, 0) as distinct_answers
from q left join a on a.parent_id = q.id
