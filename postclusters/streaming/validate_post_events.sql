-- validate_post_events: reference result over the tables registered as views.
with distinct_events as (select distinct * from post_events),
first_question as (select id, min(event_time) as first_time from distinct_events where posting_type = 1 group by id),
flagged as (
    select e.event_id, e.id, e.posting_type, e.event_time, e.arrival_time, case
        when e.posting_type = 2 and e.parent_id is null then 'answer_without_parent'
        when e.arrival_time < e.event_time then 'arrival_before_event'
        when e.posting_type = 2 and f.first_time > e.event_time then 'answer_before_question'
    end as reason
    from distinct_events e left join first_question f on f.id = e.parent_id
)
select * from flagged where reason is not null
