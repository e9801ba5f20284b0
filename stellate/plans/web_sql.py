"""Reference SQL (DuckDB dialect) for the click-stream reports."""

_EVENTS = "select distinct * from weblogs where user_id is not null"

_SESSIONED = f"""
with e as ({_EVENTS}),
g as (select *, case when lag(event_ts) over (partition by user_id order by event_ts, ingested_at nulls last,
                                               page nulls last, action nulls last) is null
                       or event_ts > lag(event_ts) over (partition by user_id order by event_ts,
                                               ingested_at nulls last, page nulls last, action nulls last)
                                     + interval 30 minute
                     then 1 else 0 end as s
      from e),
n as (select *, sum(s) over (partition by user_id order by event_ts, ingested_at nulls last, page nulls last,
                             action nulls last rows between unbounded preceding and current row) as sid
      from g)"""

WEB_SESSIONS_SQL = f"""
{_SESSIONED}
select user_id, min(event_ts) as session_start, max(event_ts) as session_end, count(*) as events,
       count(distinct page) as distinct_pages,
       count(*) filter (where lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) = 'purchase') as purchases
from n group by user_id, sid"""

PAGE_TRANSITIONS_SQL = f"""
{_SESSIONED},
t as (select lag(page) over (partition by user_id, sid order by event_ts, ingested_at nulls last, page nulls last,
                             action nulls last) as from_page, page as to_page, s from n)
select from_page, to_page, count(*) as transitions from t where s = 0 group by all"""

WEB_FUNNEL_DAILY_SQL = """
with e as (select user_id, cast(event_ts as date) as day, event_ts,
                  lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) as act
           from weblogs where user_id is not null),
u as (select day, user_id, min(event_ts) filter (where act = 'view') as fv,
             max(event_ts) filter (where act = 'purchase') as lp,
             count(*) filter (where act = 'add_to_cart') as carts from e group by all),
c as (select distinct u.day, u.user_id from u join e on e.day = u.day and e.user_id = u.user_id
      and e.act = 'add_to_cart' and e.event_ts >= u.fv and e.event_ts <= u.lp)
select u.day, count(*) filter (where fv is not null) as users_viewed, count(*) filter (where carts > 0) as users_carted,
       count(*) filter (where lp is not null) as users_purchased, count(c.user_id) as users_converted
from u left join c on c.day = u.day and c.user_id = u.user_id group by u.day"""

DAILY_ACTIVE_USERS_SQL = """
select cast(event_ts as date) as day, count(distinct user_id) as active_users, count(*) as events,
       count(*) filter (where user_id is null) as anonymous_events,
       case when count(distinct user_id) > 0
            then (count(*) - count(*) filter (where user_id is null)) / count(distinct user_id) end as events_per_user
from weblogs group by all"""

_BUCKET = """case when {a} is null or {h} is null then 'unknown'
     when epoch_us({a}) - epoch_us({h}) < 0 then 'negative'
     when epoch_us({a}) - epoch_us({h}) < 60000000 then 'under_1m'
     when epoch_us({a}) - epoch_us({h}) < 3600000000 then '1m_1h'
     when epoch_us({a}) - epoch_us({h}) < 86400000000 then '1h_1d'
     when epoch_us({a}) - epoch_us({h}) < 604800000000 then '1d_7d'
     else 'over_7d' end"""

LATE_ARRIVAL_REPORT_SQL = f"""
with b as (select 'weblogs' as source, {_BUCKET.format(a='ingested_at', h='event_ts')} as bucket from weblogs
           union all
           select 'social_media', {_BUCKET.format(a='loaded_at', h='timestamp')} from social_media)
select source, bucket, rows, rows / sum(rows) over (partition by source) as share
from (select source, bucket, count(*) as rows from b group by source, bucket)"""

SALES_WEB_ACTIVITY_SQL = r"""
with clicks as (
  select distinct *, regexp_replace(regexp_replace(lower(page), '\?.*$', '', 's'), '/$', '') as p from weblogs
)
select o.OrderID, o.OrderDate, o.CustomerID, o.ProductID, coalesce(v.activities, 0) as activities,
       v.last_activity_ts, v.last_action
from orders_data o
left join (
  select d.*, a.last_action from (
    select k.CustomerID, k.ProductID, k.OrderDate, count(*) as activities, max(c.event_ts) as last_activity_ts
    from (select distinct CustomerID, ProductID, OrderDate from orders_data) k
    join clicks c on c.user_id = k.CustomerID and c.p = '/product/' || k.ProductID and c.event_ts::date <= k.OrderDate
    group by all) d
  left join (
    select user_id, p, event_ts, min(lower(trim(action, E' \t\n\r\f' || chr(11)))) as last_action from clicks group by all) a
  on a.user_id = d.CustomerID and a.p = '/product/' || d.ProductID and a.event_ts = d.last_activity_ts
) v on v.CustomerID = o.CustomerID and v.ProductID = o.ProductID and v.OrderDate = o.OrderDate
"""

ABANDONED_CARTS_SQL = r"""
with events as (
  select distinct user_id, event_ts, page, lower(trim(action, E' \t\n\r\f' || chr(11))) as action from weblogs where user_id is not null
)
select c.user_id, c.event_ts as cart_at, min(c.page) as page
from events c
where c.action = 'add_to_cart' and not exists (
  select 1 from events x where x.user_id = c.user_id and x.event_ts <= c.event_ts + interval 1 hour
  and (x.action = 'purchase' and x.event_ts >= c.event_ts or x.action = 'add_to_cart' and x.event_ts > c.event_ts))
group by c.user_id, c.event_ts
"""
