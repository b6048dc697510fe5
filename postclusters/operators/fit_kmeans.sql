-- fit_kmeans: reference result over the tables registered as views.
with recursive chosen as (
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
ks as (select unnest([45]) as k),
slots as (
    select s.x, ks.k, r.range as slot,
           case when s.n >= ks.k then r.range
                else 1 + cast(('0x' || substr(md5('0:' || s.x || ':slot:' || r.range), 1, 8)) as bigint) % s.n
           end as pick
    from sizes s cross join ks cross join range(1, 45 + 1) r
    where r.range <= ks.k
),
seeds as (
    select s.k, (s.x // 50000) * s.k + s.slot - 1 as centroid_id, r.x as cx, r.y as cy
    from slots s join ranked r on r.x = s.x and r.rnk = s.pick
),
points as (select x, y, count(*) as w from vectors group by x, y),
fit(k, pass, centroid_id, cx, cy, shift) as (
    select k, 0, centroid_id, cx, cy, cast(null as double) from seeds
    union all
    select * from (
        with cur as (select * from fit where pass < 120 and (shift is null or shift >= 20)),
        labelled as (
            select c.k, p.x, p.y, p.w,
                   arg_min(struct_pack(cx := c.cx, cy := c.cy),
                           struct_pack(d2 := (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy), id := c.centroid_id)) as best
            from points p cross join cur c group by c.k, p.x, p.y, p.w
        ),
        sums as (
            select k, best.cx as cx, best.cy as cy, sum(x * w) as sx, sum(y * w) as sy, sum(w) as n
            from labelled group by k, best.cx, best.cy
        ),
        moved as (
            select c.k, c.pass + 1 as pass, c.centroid_id, c.cx as old_cx, c.cy as old_cy,
                   coalesce(cast(s.sx // s.n as bigint), c.cx) as new_cx,
                   coalesce(cast(s.sy // s.n as bigint), c.cy) as new_cy
            from cur c left join sums s on s.k = c.k and s.cx = c.cx and s.cy = c.cy
        )
        select k, pass, centroid_id, new_cx, new_cy,
               cast(sum((new_cx - old_cx) * (new_cx - old_cx) + (new_cy - old_cy) * (new_cy - old_cy))
                    over (partition by k) as double)
        from moved
    )
),
last_pass as (select k, max(pass) as passes from fit group by k),
final as (
    select f.k, f.centroid_id, f.cx, f.cy from fit f join last_pass l on l.k = f.k
    where f.pass = least(l.passes, 120)
)
select centroid_id, cx, cy from final
