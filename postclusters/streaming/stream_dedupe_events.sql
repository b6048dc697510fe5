-- stream_dedupe_events: reference result over the tables registered as views.
select distinct event_id, event_time, arrival_time, posting_type, id, accepted_answer_id, parent_id, score, tag from post_events
