with snapshots as (
  select unnest(generate_series(date_trunc('week', min(event_time)) + interval 7 day,
                                date_trunc('week', max(event_time)) + interval 7 day, interval 7 day)) as snapshot_time
  from post_events
), known as (
  select s.snapshot_time, e.id, e.posting_type, e.parent_id, e.score, e.tag
  from snapshots s join post_events e on e.event_time < s.snapshot_time
  qualify row_number() over (partition by s.snapshot_time, e.id order by e.event_time desc, e.event_id desc) = 1
), answers as (
  select snapshot_time, parent_id as id, greatest(max(score), 0) as high_score
  from known where posting_type = 2 and parent_id is not null group by all
)
select snapshot_time, q.tag as language, count(*) as questions, count(high_score) as answered,
       cast(trunc(median(high_score)) as bigint) as median_high_score
from known q left join answers a using (snapshot_time, id)
where q.posting_type = 1 and q.tag in (select language from languages)
group by snapshot_time, q.tag
