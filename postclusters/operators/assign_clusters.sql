-- assign_clusters: reference result over the tables registered as views.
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
labelled as (
    select * from (
        select v.question_id, v.x, v.y, c.centroid_id, c.cx, c.cy,
               (v.x - c.cx) * (v.x - c.cx) + (v.y - c.cy) * (v.y - c.cy) as d2,
               row_number() over (partition by v.question_id
                                  order by (v.x - c.cx) * (v.x - c.cx) + (v.y - c.cy) * (v.y - c.cy), c.centroid_id) as rn
        from vectors v cross join (select centroid_id, cx, cy from seed_centroids where set_name = 'k3') c)
    where rn = 1
)
select question_id, x, y, centroid_id, cx, cy, d2 from labelled
