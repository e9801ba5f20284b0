"""Reference SQL (DuckDB dialect) stating what the retail datasets return.

Each constant runs over the raw sources registered as views under their own
names; the test suite compares the Spark jobs with them.
"""

TS_TEXT = "strftime({c}, '%Y-%m-%d %H:%M:%S.%f')"


def _check_history(table: str, key: str, tracked: tuple[str, ...], carried: tuple[str, ...]) -> str:
    cols = ", ".join(carried)
    lags = ", ".join(f"lag({c}) over w as _p_{c}" for c in tracked)
    differs = " or ".join(f"_p_{c} is distinct from {c}" for c in tracked)
    return f"""
with r as (select distinct {cols}, extracted_at from {table} where {key} is not null),
f as (select *, lag(extracted_at) over w as _prev_at, {lags}
      from r window w as (partition by {key} order by extracted_at)),
o as (select * from f where _prev_at is null or {differs})
select {cols}, cast(extracted_at as timestamp) as valid_from,
       cast(lead(extracted_at) over (partition by {key} order by extracted_at) as timestamp) as valid_to,
       md5(cast({key} as varchar) || '|' || {TS_TEXT.format(c='extracted_at')}) as scd_id
from o"""


CUSTOMER_HISTORY_SQL = _check_history("customers_data", "CustomerID", ("CustomerName", "Email", "Location"),
                                      ("CustomerID", "CustomerName", "Email", "Location", "SignupDate"))

PRODUCT_HISTORY_SQL = _check_history("products_data", "ProductID", ("ProductName", "Category", "UnitPrice"),
                                     ("ProductID", "ProductName", "Category", "Stock", "UnitPrice"))

DIM_DATE_SQL = """
select cast(row_number() over (order by Order_date asc nulls last) as bigint) as date_id, Order_date,
       cast(year(Order_date) as int) as order_year, cast(quarter(Order_date) as int) as Quarter,
       cast(month(Order_date) as int) as Order_month, cast(day(Order_date) as int) as Order_day,
       strftime(Order_date, '%a') as Day_abbr, cast(dayofyear(Order_date) as int) as Day_of_the_year,
       cast(weekofyear(Order_date) as int) as Week
from (select distinct OrderDate as Order_date from orders_data)"""

_SENTIMENT_CASE = """case lower(trim(sentiment, ' '))
         when 'positive' then 'positive' when 'pos' then 'positive' when '+' then 'positive' when '1' then 'positive'
         when 'negative' then 'negative' when 'neg' then 'negative' when '-' then 'negative' when '-1' then 'negative'
         when 'neutral' then 'neutral' when 'neu' then 'neutral' when '0' then 'neutral' end"""

DIM_SOCIAL_MEDIA_SQL = f"""
select md5({TS_TEXT.format(c='timestamp')} || '||' || lower(trim(platform, ' ')) || '||' || content) as social_id,
       timestamp as event_ts, lower(trim(platform, ' ')) as platform_normalized,
       trim(content, ' ') as content_clean, {_SENTIMENT_CASE} as sentiment
from social_media"""

SOCIAL_ENRICHED_SQL = f"""
with p as (select *, cast(case sentiment when 'positive' then 1 when 'negative' then -1 when 'neutral' then 0 end as int)
                 as sentiment_score
           from (select *, cast(loaded_at as date) as load_day from ({DIM_SOCIAL_MEDIA_SQL.replace('from social_media', ', loaded_at from social_media')}))),
firsts as (select social_id, min(load_day) as d from p where social_id is not null group by social_id)
select p.social_id, event_ts, platform_normalized, content_clean, sentiment, sentiment_score
from p left join firsts f on f.social_id = p.social_id
where (p.social_id is null and p.load_day = (select min(load_day) from p))
   or (p.social_id is not null and p.load_day = f.d)"""

PLATFORM_SENTIMENTS_SQL = f"""
select platform_normalized as Platform, sentiment as Sentiment, count(*) as Sentiment_count
from ({SOCIAL_ENRICHED_SQL}) group by all"""

REVIEW_SUMMARY_SQL = """
select product_id as Product_id,
       case when count(rating) > 0
            then ((200 * sum(rating) + count(rating)) // (2 * count(rating))) / 100.0 end as avg_rating,
       count(*) as Total_reviews,
       string_agg(distinct review_text, ' | ' order by review_text) as Review_text
from reviews group by product_id"""

WEB_TRAFFIC_SQL = """
select user_id as Customer_id, page as Page, action as Action_taken, count(*) as Action_count
from weblogs group by all"""

FACT_SALES_SQL = f"""
with lines as (select distinct OrderID, OrderDate, CustomerID, ProductID, Quantity, TotalAmount, PaymentMethod
               from orders_data),
rv as (select product_id, customer_id, rating,
              row_number() over (order by timestamp nulls last, customer_id nulls last, product_id nulls last,
                                 rating nulls last, review_text nulls last) as review_id
       from reviews),
ph as ({PRODUCT_HISTORY_SQL}),
dd as ({DIM_DATE_SQL}),
cs as (select CustomerID, count(distinct OrderID) as cnt from orders_data group by CustomerID),
cr as (select customer_id, avg(rating) as r from reviews where customer_id is not null group by customer_id),
f as (
  select l.OrderID as Order_id, l.CustomerID as Customer_id, cast(coalesce(dd.date_id, 0) as bigint) as Date_id,
         l.ProductID as Product_id, cast(coalesce(rv.review_id, 0) as bigint) as Review_id, 0 as Activity_id,
         l.Quantity, l.TotalAmount as Total_amount, ph.UnitPrice as Product_price,
         coalesce(cast(rv.rating as double), 0.0) as Avg_product_rating, coalesce(cr.r, 0.0) as Avg_customer_rating,
         cs.cnt as Customer_order_count, l.PaymentMethod
  from lines l
  left join rv on rv.product_id = l.ProductID and rv.customer_id = l.CustomerID
  left join ph on ph.ProductID = l.ProductID and ph.valid_from <= cast(l.OrderDate as timestamp)
              and (ph.valid_to is null or cast(l.OrderDate as timestamp) < ph.valid_to)
  left join cs on cs.CustomerID is not distinct from l.CustomerID
  left join cr on cr.customer_id = l.CustomerID
  left join dd on dd.Order_date = l.OrderDate)
select cast(row_number() over (order by Order_id nulls last, Product_id nulls last, Review_id nulls last,
            Date_id nulls last, Customer_id nulls last, Quantity nulls last, Total_amount nulls last,
            PaymentMethod nulls last, Product_price nulls last) as bigint) as sales_id, *,
       timestamp '2025-01-01 00:00:00' as created_at, timestamp '2025-01-01 00:00:00' as updated_at
from f"""
