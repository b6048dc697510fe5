-- upsert_posts_from_stream: reference result over the tables registered as views.
with distinct_events as (select distinct * from post_events),
current as (
    select posting_type, id, accepted_answer_id, parent_id, score, tag from (
        select *, row_number() over (partition by id order by event_time desc, event_id desc) as rn
        from distinct_events)
    where rn = 1
)
select posting_type, id, accepted_answer_id, parent_id, score, tag from posts
where id not in (select id from post_events)
union all
select posting_type, id, accepted_answer_id, parent_id, score, tag from current
