"""DuckDB SQL that clusters near duplicates by comparing all pairs that share a shingle."""

from string import ascii_lowercase, ascii_uppercase

NEAR_DUPLICATES = rf"""
with recursive
words as (
    select doc_id,
           regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
                              '[^\x20\x09-\x0D]+') as list
    from documents),
places as (
    select doc_id, unnest(list) as word, unnest(range(len(list))) as place, len(list) as n
    from words),
shingles as materialized (
    select distinct doc_id,
           concat_ws(' ', word, lead(word, 1) over onward, lead(word, 2) over onward,
                     lead(word, 3) over onward, lead(word, 4) over onward) as shingle
    from places window onward as (partition by doc_id order by place)
    qualify place = 0 or place + 5 <= n),
sizes as materialized (
    select doc_id, count(shingle) as size from documents left join shingles using (doc_id)
    group by doc_id),
common as (
    select a.doc_id as a, b.doc_id as b, count(*) as n
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id != b.doc_id group by all),
links as materialized (
    select a, b from common join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * n >= 80 * (x.size + y.size - n)),
reached(doc_id, origin) as (
    select doc_id, doc_id from documents
    union select b, origin from reached join links on a = doc_id where origin < b)
select doc_id, size as n_shingles, min(origin) as component_id,
       (select count(*) from links where a = doc_id) as n_links
from sizes join reached using (doc_id)
group by doc_id, size
"""
