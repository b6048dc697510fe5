-- stream_assign_questions: reference result over the tables registered as views.
with distinct_events as (select distinct * from post_events),
current as (
    select posting_type, id, accepted_answer_id, parent_id, score, tag from (
        select *, row_number() over (partition by id order by event_time desc, event_id desc) as rn
        from distinct_events)
    where rn = 1
),
stream_scores as (
    select parent_id as question_id, count(distinct id) as n_answers, greatest(max(score), 0) as high_score
    from current where posting_type = 2 and parent_id is not null group by parent_id
),
vectors as (
    select c.id as question_id, cast(l.lang_index as bigint) * 50000 as x, cast(s.high_score as bigint) as y
    from current c join languages l on l.language = c.tag join stream_scores s on s.question_id = c.id
    where c.posting_type = 1
),
labelled as (
    select * from (
        select v.question_id, v.x, v.y, c.centroid_id, c.cx, c.cy,
               (v.x - c.cx) * (v.x - c.cx) + (v.y - c.cy) * (v.y - c.cy) as d2,
               row_number() over (partition by v.question_id
                                  order by (v.x - c.cx) * (v.x - c.cx) + (v.y - c.cy) * (v.y - c.cy), c.centroid_id) as rn
        from vectors v cross join (select centroid_id, cx, cy from seed_centroids where set_name = 'k45') c)
    where rn = 1
)
select question_id, x, y, centroid_id, cx, cy, d2 from labelled
