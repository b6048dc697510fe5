-- duplicate_question_ids: reference result over the tables registered as views.
with versions as (
    select id, accepted_answer_id, parent_id, score, tag, count(*) as c
    from posts where posting_type = 1 group by all
)
select id as question_id, cast(sum(c) as bigint) as copies, count(*) as versions
from versions group by id having sum(c) >= 2
