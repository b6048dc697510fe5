-- unanswered_questions_by_language: reference result over the tables registered as views.
with chosen as (
    select id, posting_type, accepted_answer_id, parent_id, score, tag from (
        select *, row_number() over (
            partition by id
            order by accepted_answer_id asc nulls first, parent_id asc nulls first,
                     score asc nulls first, tag asc nulls first) as rn
        from posts where posting_type = 1)
    where rn = 1
),
answered as (select distinct parent_id from posts where posting_type = 2 and parent_id is not null)
select l.language, count(*) as questions, count(*) filter (where a.parent_id is null) as unanswered
from chosen c join languages l on l.language = c.tag left join answered a on a.parent_id = c.id
group by l.language
