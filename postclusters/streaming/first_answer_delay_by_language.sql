with questions as (
  select id, min(event_time) as start,
         arg_max(posting_type, (event_time, event_id)) as posting_type,
         last(coalesce(tag, '') order by event_time, event_id) as tag
  from post_events group by id
), answers as (
  select parent_id as id, min(event_time) as answered
  from post_events where posting_type = 2 and parent_id is not null group by parent_id
)
select q.tag as language,
       count(*) as questions,
       count(a.answered) as answered,
       median((epoch_us(a.answered) - epoch_us(q.start)) / 1e6) as median_seconds
from questions q left join answers a using (id)
where q.posting_type = 1 and q.tag in (select language from languages)
group by q.tag
