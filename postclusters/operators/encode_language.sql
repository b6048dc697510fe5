-- encode_language: reference result over the tables registered as views.
with chosen as (
    select id, posting_type, accepted_answer_id, parent_id, score, tag from (
        select *, row_number() over (
            partition by id
            order by accepted_answer_id asc nulls first, parent_id asc nulls first,
                     score asc nulls first, tag asc nulls first) as rn
        from posts where posting_type = 1)
    where rn = 1
),
best as (
    select parent_id, max(score) as max_score, count(*) as n_rows
    from posts where posting_type = 2 and parent_id is not null group by parent_id
)
select c.id as question_id, c.tag, greatest(b.max_score, 0) as high_score, l.lang_index
from chosen c join best b on b.parent_id = c.id join languages l on l.language = c.tag
