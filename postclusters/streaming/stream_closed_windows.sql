-- stream_closed_windows: reference result over the tables registered as views, for events read in one batch.
with distinct_events as (select distinct * from post_events),
watermark as (select epoch_us(max(event_time)) - 3600000000 as wm from post_events),
on_time as (
    select posting_type, (epoch_us(event_time) // 3600000000) * 3600000000 as start_us
    from distinct_events where epoch_us(arrival_time) - epoch_us(event_time) <= 3600000000
)
select to_timestamp(start_us / 1000000) as window_start, to_timestamp(start_us / 1000000) + interval 1 hour as window_end,
       posting_type, count(*) as n_events
from on_time cross join watermark
where start_us + 3600000000 <= wm
group by start_us, posting_type
