"""DuckDB reference queries for the worklist jobs. Jobs that parse pages are not covered."""

from yearmark.plans.schools_sql import MENTIONS

REFERENCED_SCHOOLS = f"""
select title, count(*) as n_mentions, count(distinct id) as n_people,
       exists (select 1 from school_worklist w where w.title = m.title) as listed
from ({MENTIONS}) m
where trim(title, ' ') <> ''
group by title
"""

PENDING_SCHOOLS = """
select title, min(row_no) as first_row_no, count(*) as n_listed,
       (select count(distinct page_id) from school_pages p where p.title = w.title) as n_pages
from school_worklist w
where title is not null and not exists (select 1 from school_stats where university = title)
group by title
"""

RESUME_BY_COUNT = """
with placed as (
    select row_no, title, row_number() over (order by row_no) as list_position,
           exists (select 1 from school_stats where university = title) as is_stored
    from school_worklist)
select row_no, title, list_position,
       if(list_position <= (select count(*) from school_stats),
          if(is_stored, 'done', 'missed'), if(is_stored, 'redone', 'to_do')) as outcome
from placed
"""
