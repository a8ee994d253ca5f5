-- Documents of each source that fail each combination of the five filter conditions.
with judged as (
    select doc_id, coalesce(source, '') as part, coalesce(text, '') as body,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') as words
    from documents
), failing as (
    select j.doc_id, part,
           (len(words) < 50)::int
           + 2 * (100 * list_unique(words) < 65 * len(words))::int
           + 4 * (100 * length(regexp_replace(body, '[^A-Z]+', '', 'g')) > 5 * length(body))::int
           + 8 * regexp_matches(body, '[#$%&*|]')::int
           + 16 * (row_number() over (partition by body order by j.doc_id) > 1)::int as fails,
           coalesce(l.quality = 1, false) as good, coalesce(l.toxic = 1, false) as toxic
    from judged j left join labels l using (doc_id)
)
select part, fails, count(*) as n, count(*) filter (good) as good, count(*) filter (toxic) as toxic
from failing group by part, fails
