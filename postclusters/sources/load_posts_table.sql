-- load_posts_table: reference result over the tables registered as views.
with fields as (
    select source_file, line_no, value, string_split(value, ',') as f from post_lines
),
checked as (
    select *, len(f) as n,
        case when regexp_full_match(f[1], '[+-]?[0-9]+') then try_cast(f[1] as integer) end as pt,
        case when regexp_full_match(f[2], '[+-]?[0-9]+') then try_cast(f[2] as bigint) end as pid,
        case when regexp_full_match(f[3], '[+-]?[0-9]+') then try_cast(f[3] as bigint) end as aa,
        case when regexp_full_match(f[4], '[+-]?[0-9]+') then try_cast(f[4] as bigint) end as par,
        case when regexp_full_match(f[5], '[+-]?[0-9]+') then try_cast(f[5] as integer) end as sc
    from fields
),
classified as (
    select *, case
        when n < 5 then 'too_few_fields'
        when pt is null then 'bad_posting_type'
        when pid is null then 'bad_id'
        when f[3] <> '' and aa is null then 'bad_accepted_answer_id'
        when f[4] <> '' and par is null then 'bad_parent_id'
        when sc is null then 'bad_score'
    end as reason
    from checked
)
select pt as posting_type, pid as id, aa as accepted_answer_id, par as parent_id, sc as score,
       nullif(f[6], '') as tag, source_file, line_no
from classified where reason is null
