"""DuckDB reference queries that define the expected output of selected jobs.

Each query covers only the columns that do not depend on a trained model. No job runs these queries.
"""

_LOWER_ASCII_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT = _LOWER_ASCII_TEMPLATE.format("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_DUPLICATE_GROUPS = f"""
select
    doc_id,
    max(doc_id) over (partition by lowered) as keep_id,
    count(*) over (partition by lowered) as group_size,
    doc_id = keep_id as kept,
    sha256(lowered) as text_sha256
from (select doc_id, {_TEXT} as lowered from documents)
"""

MATCHING_URL_RULES = f"""
select
    page_id,
    {_LOWER_ASCII_TEMPLATE.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} as host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path,
    case
        when '.' || host like '%.example.net' and path like '/en/%' then 'example.net/en/'
        when '.' || host like '%.example.com' and path like '/de/%' then 'example.com/de/'
        when '.' || host like '%.org' and path like '/fr/%' then 'org/fr/'
        when '.' || host like '%.net' and path like '/%' then 'net/'
    end as rule
from pages
"""

BENCHMARK_HITS = f"""
with texts as (select doc_id, {_WORDS} as words from documents),
items as (select item_id::text as item, {_WORDS} as words from benchmark),
windows as (
    select
        item,
        least(len(words), 10) as width,
        unnest([words[i:i + 9] for i in range(1, greatest(len(words) - 8, 2))]) as phrase
    from items
    where len(words) > 0
),
stretches as (
    select
        doc_id,
        width,
        unnest(range(len(words))) as start,
        unnest([words[i + 1:i + width] for i in range(len(words))]) as phrase
    from texts, (select distinct width from windows)
),
hits as (
    select doc_id, count(distinct word) as n_hit, list_sort(list(distinct item)) as items
    from (
        select doc_id, item, unnest(range(start, start + width)) as word
        from stretches join windows using (width, phrase)
    )
    group by doc_id
)
select
    doc_id,
    len(words) as n_words,
    coalesce(hits.n_hit, 0) as n_hit,
    coalesce(len(items), 0) as n_items,
    sha256(coalesce(array_to_string(items, ','), '')) as items_sha256,
    hits.n_hit is not null as contaminated
from texts left join hits using (doc_id)
"""

LICENSE_MENTIONS = f"""
with texts as (select doc_id, {_WORDS} as words from documents),
places as (
    select
        doc_id,
        unnest(range(len(words))) as start,
        unnest([
            case
                when words[i + 1:i + 2] = ['mit', 'license'] then 'mit'
                when words[i + 1:i + 2] = ['apache', 'license'] then 'apache'
                when words[i + 1:i + 3] = ['general', 'public', 'license'] then 'gpl'
            end
            for i in range(len(words))
        ]) as name
    from texts
)
select
    doc_id,
    len(words) as n_words,
    count(name) as n_base,
    min(start) as first_word,
    max(start) as last_word,
    coalesce(string_agg(distinct name, ',' order by name), '') as base_labels
from texts left join (select * from places where name is not null) using (doc_id)
group by doc_id, n_words
"""
