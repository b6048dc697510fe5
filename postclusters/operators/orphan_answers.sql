-- orphan_answers: reference result over the tables registered as views.
select a.id as answer_id, a.parent_id, a.score,
       case when a.parent_id is null then 'no_parent' else 'missing_question' end as reason
from posts a
where a.posting_type = 2
  and (a.parent_id is null or not exists (select 1 from posts q where q.posting_type = 1 and q.id = a.parent_id))
