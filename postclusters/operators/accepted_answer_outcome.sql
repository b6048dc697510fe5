-- accepted_answer_outcome: reference result over the tables registered as views.
with chosen as (
    select id, posting_type, accepted_answer_id, parent_id, score, tag from (
        select *, row_number() over (
            partition by id
            order by accepted_answer_id asc nulls first, parent_id asc nulls first,
                     score asc nulls first, tag asc nulls first) as rn
        from posts where posting_type = 1)
    where rn = 1
),
answers as (select parent_id, id, score from posts where posting_type = 2 and parent_id is not null),
acc as (
    select c.id as question_id, max(a.score) as accepted_score, count(a.id) as found
    from chosen c left join answers a on a.parent_id = c.id and a.id = c.accepted_answer_id
    where c.accepted_answer_id is not null group by c.id
),
best as (select parent_id, max(score) as best_score from answers group by parent_id)
select c.id as question_id, c.accepted_answer_id, acc.found > 0 as accepted_found, acc.accepted_score, b.best_score,
       coalesce(acc.accepted_score = b.best_score, false) as accepted_is_best
from chosen c join acc on acc.question_id = c.id left join best b on b.parent_id = c.id
where c.accepted_answer_id is not null
