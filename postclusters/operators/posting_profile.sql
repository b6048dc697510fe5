-- posting_profile: reference result over the tables registered as views.
select posting_type, count(*) as n_rows, count(distinct id) as distinct_ids,
       count(*) filter (where parent_id is null) as null_parent, count(*) filter (where tag is null) as null_tag,
       min(score) as min_score, max(score) as max_score
from posts group by posting_type
