-- unmatched_tags: reference result over the tables registered as views.
with q as (
    select tag, count(*) as questions from posts
    where posting_type = 1 and tag is not null and tag not in (select language from languages)
    group by tag
)
select q.tag, q.questions, l.language as folds_to
from q left join languages l on lower(l.language) = lower(trim(q.tag, ' ' || chr(9) || chr(13) || chr(10)))
