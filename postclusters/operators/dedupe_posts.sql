-- dedupe_posts: reference result over the tables registered as views.
select id, posting_type, accepted_answer_id, parent_id, score, tag from (
    select *, row_number() over (
        partition by id
        order by posting_type asc nulls first, accepted_answer_id asc nulls first, parent_id asc nulls first,
                 score asc nulls first, tag asc nulls first) as rn
    from posts)
where rn = 1
