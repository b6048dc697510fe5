-- select_answers: reference result over the tables registered as views.
select parent_id as question_id, id as answer_id, score from posts where posting_type = 2 and parent_id is not null
