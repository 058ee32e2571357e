-- The pages before their poll's first empty one; the records are null for a damaged page.
with parsed as (
    select
        *,
        if(json_valid(body) and ltrim(body) ^@ '[', json_extract(body, '$[*]'), null) as records
    from courier_pages
)
select * from parsed
qualify coalesce(
    page_offset < min(page_offset) filter (len(records) = 0) over (partition by poll_id), true)
