-- sample_seeds: reference result over the tables registered as views.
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
ranked as (
    select question_id, x, y, row_number() over (
        partition by x order by md5('0:' || x || ':' || question_id), question_id) as rnk
    from vectors
),
sizes as (select x, count(*) as n from vectors group by x),
slots as (
    select s.x, s.n, r.range as slot,
           case when s.n >= 45 then r.range
                else 1 + cast(('0x' || substr(md5('0:' || s.x || ':slot:' || r.range), 1, 8)) as bigint) % s.n
           end as pick
    from sizes s cross join range(1, 45 + 1) r
    
)
select (s.x // 50000) * 45 + s.slot - 1 as centroid_id, r.x as cx, r.y as cy, r.question_id
from slots s join ranked r on r.x = s.x and r.rnk = s.pick
