-- select_questions: reference result over the tables registered as views.
select id as question_id, accepted_answer_id, score, tag from posts where posting_type = 1
