-- clustering_study: reference result over the tables registered as views.
with recursive fields as (
    select source_file, line_no, value, string_split(value, ',') as f from post_lines
),
checked as (
    select *, len(f) as n,
        case when regexp_full_match(f[1], '[+-]?[0-9]+') then try_cast(f[1] as integer) end as pt,
        case when regexp_full_match(f[2], '[+-]?[0-9]+') then try_cast(f[2] as bigint) end as pid,
        case when regexp_full_match(f[3], '[+-]?[0-9]+') then try_cast(f[3] as bigint) end as aa,
        case when regexp_full_match(f[4], '[+-]?[0-9]+') then try_cast(f[4] as bigint) end as par,
        case when regexp_full_match(f[5], '[+-]?[0-9]+') then try_cast(f[5] as integer) end as sc
    from fields
),
classified as (
    select *, case
        when n < 5 then 'too_few_fields'
        when pt is null then 'bad_posting_type'
        when pid is null then 'bad_id'
        when f[3] <> '' and aa is null then 'bad_accepted_answer_id'
        when f[4] <> '' and par is null then 'bad_parent_id'
        when sc is null then 'bad_score'
    end as reason
    from checked
),
line_posts as (
    select pt as posting_type, pid as id, aa as accepted_answer_id, par as parent_id, sc as score,
           nullif(f[6], '') as tag
    from classified where reason is null
),
chosen as (
    select id, posting_type, accepted_answer_id, parent_id, score, tag from (
        select *, row_number() over (
            partition by id
            order by accepted_answer_id asc nulls first, parent_id asc nulls first,
                     score asc nulls first, tag asc nulls first) as rn
        from line_posts where posting_type = 1)
    where rn = 1
),
best as (
    select parent_id, max(score) as max_score, count(*) as n_rows
    from line_posts where posting_type = 2 and parent_id is not null group by parent_id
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
ks as (select unnest([25, 30, 35, 40, 45, 50, 55]) as k),
slots as (
    select s.x, ks.k, r.range as slot,
           case when s.n >= ks.k then r.range
                else 1 + cast(('0x' || substr(md5('0:' || s.x || ':slot:' || r.range), 1, 8)) as bigint) % s.n
           end as pick
    from sizes s cross join ks cross join range(1, 55 + 1) r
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
),
labelled_final as (
    select * from (
        select m.k, v.question_id, v.x, v.y, m.centroid_id, m.cx, m.cy,
               (v.x - m.cx) * (v.x - m.cx) + (v.y - m.cy) * (v.y - m.cy) as d2,
               row_number() over (partition by m.k, v.question_id
                                  order by (v.x - m.cx) * (v.x - m.cx) + (v.y - m.cy) * (v.y - m.cy), m.centroid_id) as rn
        from vectors v cross join (select * from final where k in (25, 30, 35, 40, 45, 50, 55)) m)
    where rn = 1
),
curve as (
    select k, cast(sum(d2) as double) as sse from labelled_final group by k
),
signed as (
    select k, sse, sse - lag(sse) over (order by k) as d from curve
),
chosen_k as (
    select coalesce(
        (select min(k) from signed where d < 0.1 * (select max(d) from signed)),
        (select min(k) from curve where sse = (select max(sse) from curve))) as k
),
capped as (
    select f.k, f.centroid_id, f.cx, f.cy from fit f join last_pass l on l.k = f.k
    where f.pass = least(l.passes, 121 - f.k)
),
models as (
    select 'single' as section, 45 as k, centroid_id, cx, cy from final where k = 45
    union all
    select 'sweep', k, centroid_id, cx, cy from capped
    union all
    select 'chosen', c.k, centroid_id, cx, cy from capped c join chosen_k h on h.k = c.k
),
labelled as (
    select * from (
        select m.section, m.k, v.question_id, v.x, v.y, m.cx, m.cy,
               (v.x - m.cx) * (v.x - m.cx) + (v.y - m.cy) * (v.y - m.cy) as d2,
               row_number() over (partition by m.section, m.k, v.question_id
                                  order by (v.x - m.cx) * (v.x - m.cx) + (v.y - m.cy) * (v.y - m.cy), m.centroid_id) as rn
        from vectors v cross join models m)
    where rn = 1
),
stats as (
    select section, k, cx, cy, count(*) as cluster_size, quantile_cont(y, 0.5) as med from labelled group by section, k, cx, cy
),
per_lang as (
    select section, k, cx, cy, x // 50000 as li, count(*) as n from labelled group by section, k, cx, cy, x // 50000
),
dominant as (
    select section, k, cx, cy, li, n from (
        select *, row_number() over (partition by section, k, cx, cy order by n desc, li asc) as rn from per_lang)
    where rn = 1
),
summary as (
    select s.section, s.k, row_number() over (partition by s.section, s.k order by cast(trunc(s.med) as bigint) desc, s.cx, s.cy) as rank,
           s.cx, s.cy, l.language, cast((d.n * 100) // s.cluster_size as double) as language_pct,
           s.cluster_size, cast(trunc(s.med) as bigint) as median_score
    from stats s join dominant d using (section, k, cx, cy) join languages l on l.lang_index = d.li
),
model_sse as (select section, k, cast(sum(d2) as double) as sse from labelled group by section, k)
select s.section, cast(s.k as integer) as k, cast(rank as integer) as rank, s.cx, s.cy, language, language_pct, cluster_size, median_score, e.sse
from summary s join model_sse e on e.section = s.section and e.k = s.k
