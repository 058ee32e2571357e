with runs as (
    select id, row_number() over (order by id)::int as run_no from bonus_ranks where id > -1
)
select * from stg_ranks_snapshot join runs using (id)
