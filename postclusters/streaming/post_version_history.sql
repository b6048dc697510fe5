with versions as (select distinct * exclude (arrival_time) from post_events)
select id,
       cast(row_number() over w as integer) as version,
       event_id,
       event_time as valid_from,
       lead(event_time) over w as valid_to,
       lead(event_id) over w is null as is_current,
       posting_type, accepted_answer_id, parent_id, score, tag
from versions
window w as (partition by id order by event_time, event_id)
