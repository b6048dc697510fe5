-- late_events: reference result over the tables registered as views.
select distinct event_id, id, event_time, arrival_time,
       (epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0 as lateness_seconds
from post_events where epoch_us(arrival_time) - epoch_us(event_time) > 3600000000
