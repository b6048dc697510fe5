-- join_questions_answers: reference result over the tables registered as views.
select q.id as question_id, q.accepted_answer_id, q.score as question_score, q.tag,
       a.id as answer_id, a.score as answer_score
from posts q join posts a on a.parent_id = q.id
where q.posting_type = 1 and a.posting_type = 2
