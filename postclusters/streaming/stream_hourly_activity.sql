-- stream_hourly_activity: reference result over the tables registered as views.
with distinct_events as (select distinct * from post_events),
on_time as (
    select *, to_timestamp((epoch_us(event_time) // 3600000000) * 3600) as window_start
    from distinct_events where epoch_us(arrival_time) - epoch_us(event_time) <= 3600000000
)
select window_start, window_start + interval 1 hour as window_end, posting_type,
       count(distinct event_id) as n_events, count(distinct id) as n_posts
from on_time group by window_start, posting_type
