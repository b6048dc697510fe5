-- top_answered_questions: reference result over the tables registered as views.
with chosen as (
    select id, posting_type, accepted_answer_id, parent_id, score, tag from (
        select *, row_number() over (
            partition by id
            order by accepted_answer_id asc nulls first, parent_id asc nulls first,
                     score asc nulls first, tag asc nulls first) as rn
        from posts where posting_type = 1)
    where rn = 1
),
a as (select parent_id, count(*) as n from posts where posting_type = 2 and parent_id is not null group by parent_id),
counted as (select c.id as question_id, coalesce(a.n, 0) as n_answers, c.tag from chosen c left join a on a.parent_id = c.id)
select cast(rank as integer) as rank, question_id, n_answers, tag from (
    select row_number() over (order by n_answers desc, question_id asc) as rank, * from counted)
where rank <= 10
