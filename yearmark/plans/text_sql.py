"""DuckDB SQL equivalents of the text jobs."""

from yearmark.plans.careers_sql import JOBS

# DuckDB lowercases per character; the dotted I and final sigma need full Unicode case mapping.
_LOWERCASE_TEXT = r"""
lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
"""
_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[\pL\pN]+|[^ \t\n\v\f\r]')"

_TEXT_OCCURRENCES = f"""
select row_number() over () as use_no, field, text
from (select unnest(['title', 'subtitle']) as field, unnest([title, subtitle]) as text
      from ({JOBS}))
where text is not null
"""


def _build_lemmas_query(texts_relation: str) -> str:
    return f"""
    select t.*, coalesce(lemma_forms.lemma, t.token) as lemma
    from (select * exclude (tokens), unnest(tokens) as token, unnest(range(len(tokens))) as place
          from (select *, {_TOKENS} as tokens from {texts_relation})) t
    left join lemma_forms using (token)
    """


def build_vectors_query(
    texts_query: str, vector_set: str = "word_vectors", divisor: str = "n_tokens"
) -> str:
    """Build a query for the token counts and mean vector per distinct ``text`` in ``texts_query``."""
    return f"""
    with numbered as materialized (
        select row_number() over () as text_no, text from (select distinct text from ({texts_query}))),
    words as (
        select text_no, count(*) as n_tokens, count(embedding) as n_known,
               list(embedding) filter (embedding is not null) as known
        from ({_build_lemmas_query("numbered")}) l left join {vector_set} v on v.token = l.lemma
        group by text_no),
    dimension as (select max(len(embedding)) as n from {vector_set})
    select text, coalesce(n_tokens, 0)::int as n_tokens, coalesce(n_known, 0)::int as n_known,
           [coalesce(list_sum([e[i + 1]::double for e in known]) / words.{divisor}, 0)::float
            for i in range((select n from dimension))] as text_vector
    from numbered left join words using (text_no)
    """


TEXT_TOKENS = f"""
with texts as (select text, count(*) as n_uses from ({_TEXT_OCCURRENCES}) group by text),
lists as (select text, list(lemma order by place) as lemmas from ({_build_lemmas_query("texts")}) group by 1)
select text, n_uses, {_TOKENS} as tokens, coalesce(lemmas, []) as lemmas
from texts left join lists using (text)
"""

LEMMA_COUNTS = f"""
select field, lemma, count(*) as n_tokens, count(distinct use_no) as n_jobs,
       count(distinct token) as n_forms, lemma in (select token from word_vectors) as has_vector
from ({_build_lemmas_query(f"({_TEXT_OCCURRENCES})")}) group by field, lemma
"""

VECTOR_COVERAGE = (
    f"with lemmas as materialized ({_build_lemmas_query(f'({_TEXT_OCCURRENCES})')}) "
    + " union all ".join(
        f"""
    select '{vector_set}' as vector_set, '{field}' as field, count(distinct use_no) as n_texts,
           count(*) as n_tokens, count(v.token) as n_known,
           count(distinct use_no) - count(distinct use_no) filter (v.token is not null)
               as n_texts_unknown,
           count(v.token) / nullif(count(*), 0) as coverage
    from lemmas left join {vector_set} v on v.token = lemma
    where field = '{field}'
    """
        for vector_set in ("word_vectors", "word_vectors_300")
        for field in ("title", "subtitle")
    )
)

TEXT_VECTORS = build_vectors_query(_TEXT_OCCURRENCES)

_ABOUT_TEXTS = "select distinct id, crawled_at, about as text from profiles where about is not null"

ABOUT_VECTORS = f"""
select id, crawled_at, n_tokens, n_known, text_vector as about_vector
from ({_ABOUT_TEXTS}) join ({build_vectors_query(_ABOUT_TEXTS, divisor="n_known")}) using (text)
"""
