-- refresh_vectors_from_stream: reference result over the tables registered as views.
with distinct_events as (select distinct * from post_events),
current as (
    select posting_type, id, accepted_answer_id, parent_id, score, tag from (
        select *, row_number() over (partition by id order by event_time desc, event_id desc) as rn
        from distinct_events)
    where rn = 1
),
merged as (
    select posting_type, id, accepted_answer_id, parent_id, score, tag from posts
    where id not in (select id from post_events)
    union all
    select posting_type, id, accepted_answer_id, parent_id, score, tag from current
),
chosen as (
    select id, posting_type, accepted_answer_id, parent_id, score, tag from (
        select *, row_number() over (
            partition by id
            order by accepted_answer_id asc nulls first, parent_id asc nulls first,
                     score asc nulls first, tag asc nulls first) as rn
        from merged where posting_type = 1)
    where rn = 1
),
best as (
    select parent_id, max(score) as max_score, count(*) as n_rows
    from merged where posting_type = 2 and parent_id is not null group by parent_id
)
select c.id as question_id, cast(l.lang_index as bigint) * 50000 as x, cast(greatest(b.max_score, 0) as bigint) as y
from chosen c join best b on b.parent_id = c.id join languages l on l.language = c.tag
