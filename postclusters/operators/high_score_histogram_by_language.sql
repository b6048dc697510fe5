-- high_score_histogram_by_language: reference result over the tables registered as views.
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
),
vectors as (
    select c.id as question_id, cast(l.lang_index as bigint) * 50000 as x,
           cast(greatest(b.max_score, 0) as bigint) as y
    from chosen c join best b on b.parent_id = c.id join languages l on l.language = c.tag
),
bucketed as (select x, case when y = 0 then 0 else length(bin(y)) end as bucket from vectors)
select l.language, cast(b.bucket as integer) as bucket,
       case when b.bucket = 0 then 0 else (cast(1 as bigint) << (b.bucket - 1)) end as lower,
       case when b.bucket = 0 then 0 else (cast(1 as bigint) << b.bucket) - 1 end as upper,
       count(*) as n
from bucketed b join languages l on l.lang_index = b.x // 50000 group by l.language, b.bucket
