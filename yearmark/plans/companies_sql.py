"""DuckDB reference queries for the employer jobs."""

from yearmark.plans.careers_sql import JOBS
from yearmark.plans.profiles_sql import LATEST_PROFILES

SIZE_BANDS = """
with parts as (
    select *, regexp_extract(replace(replace(company_size, ',', ''), ' ', ''),
                             '^([0-9]*)([-–+]?)([0-9]*)', ['low', 'sign', 'high']) as p
    from companies
    qualify row_number() over (partition by company_id order by crawled_at desc) = 1),
numbers as (
    select *, if(length(p.low) <= 9, try_cast(p.low as int), null) as low,
           if(length(p.high) <= 9, try_cast(p.high as int), null) as high
    from parts)
select company_id, company_name, company_size, low as min_employees,
       case when low is null or p.sign = '+' then null when p.sign = '' then low else high end
           as max_employees
from numbers
"""

SCREENED_JOBS = f"""
select id, crawled_at, pos, company_id, min_employees, more_than_year
from ({JOBS}) join ({SIZE_BANDS}) using (company_id)
where min_employees >= 11
"""

HEADCOUNT_CHECK = f"""
select company_id, max_employees, count(id) as n_people,
       coalesce(count(id) > max_employees, false) as over_stated_size
from ({SIZE_BANDS}) left join ({LATEST_PROFILES}) on current_company_id = company_id
group by company_id, max_employees
"""
