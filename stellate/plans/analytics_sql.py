"""Reference SQL (DuckDB dialect) for the analytics, ERP reports and audits."""

from .erp_sql import (CUSTOMER_HISTORY_SQL as ERP_CUSTOMER_HISTORY_SQL, ERP_FACT_SALES_SQL,
                      ORDER_HEADER_HISTORY_SQL, ORDER_LINE_HISTORY_SQL, PRODUCT_HISTORY_SQL as ERP_PRODUCT_HISTORY_SQL,
                      DIM_PRODUCT_SQL)
from .retail_sql import CUSTOMER_HISTORY_SQL, PRODUCT_HISTORY_SQL

DISTINCT_ORDERS = ("select distinct OrderID, OrderDate, CustomerID, ProductID, Quantity, TotalAmount, PaymentMethod "
                   "from orders_data")

ORDER_PRICE_AT_DATE_SQL = f"""
with h as ({PRODUCT_HISTORY_SQL})
select o.OrderID, o.ProductID, o.OrderDate, h.UnitPrice, h.valid_from as version_from
from orders_data o left join h on h.ProductID = o.ProductID and h.valid_from <= cast(o.OrderDate as timestamp)
     and (h.valid_to is null or cast(o.OrderDate as timestamp) < h.valid_to)"""

CUSTOMER_LOCATION_AT_ORDER_SQL = f"""
with h as ({CUSTOMER_HISTORY_SQL})
select o.OrderID, o.CustomerID, o.OrderDate, h.Location, h.Email, h.valid_from is not null as in_history
from orders_data o left join h on h.CustomerID = o.CustomerID and h.valid_from <= cast(o.OrderDate as timestamp)
     and (h.valid_to is null or cast(o.OrderDate as timestamp) < h.valid_to)"""

CURRENT_CUSTOMERS_SQL = f"""
select CustomerID, CustomerName, Email, Location, SignupDate, valid_from
from ({CUSTOMER_HISTORY_SQL}) where valid_to is null"""

CUSTOMERS_AS_OF_SQL = f"""
select CustomerID, CustomerName, Email, Location, SignupDate, valid_from
from ({CUSTOMER_HISTORY_SQL})
where valid_from <= timestamp '2022-01-01 00:00:00'
  and (valid_to is null or timestamp '2022-01-01 00:00:00' < valid_to)"""

DAILY_REVENUE_BY_CATEGORY_SQL = f"""
with h as ({PRODUCT_HISTORY_SQL})
select o.OrderDate, h.Category, count(*) as lines, sum(o.Quantity) as units, sum(o.TotalAmount) as revenue
from ({DISTINCT_ORDERS}) o left join h on h.ProductID = o.ProductID
     and h.valid_from <= cast(o.OrderDate as timestamp)
     and (h.valid_to is null or cast(o.OrderDate as timestamp) < h.valid_to)
group by all"""

MONTHLY_SALES_BY_PAYMENT_METHOD_SQL = f"""
select date_trunc('month', OrderDate)::date as month,
       lower(regexp_replace(PaymentMethod, '^\\s+|\\s+$', '', 'g')) as payment_method,
       count(distinct OrderID) as orders, count(*) as lines, sum(TotalAmount) as revenue
from ({DISTINCT_ORDERS}) where OrderDate is not null group by all"""

CUSTOMER_RFM_SQL = f"""
select CustomerID, min(OrderDate) as first_order_date, max(OrderDate) as last_order_date,
       cast(date_diff('day', max(OrderDate), date '2025-01-01') as int) as recency_days,
       count(distinct OrderID) as frequency, sum(TotalAmount) as monetary
from ({DISTINCT_ORDERS}) where CustomerID is not null and OrderDate < date '2025-01-01' group by CustomerID"""

FIRST_ORDER_COHORT_RETENTION_SQL = """
with a as (select distinct CustomerID, date_trunc('month', OrderDate)::date as m from orders_data
           where CustomerID is not null and OrderDate is not null),
c as (select CustomerID, min(m) as cohort_month from a group by CustomerID),
s as (select cohort_month, count(*) as cohort_size from c group by cohort_month)
select cohort_month, month_offset, cohort_size, count(*) as active_customers, count(*) / cohort_size as retention
from (select c.cohort_month, cast(date_diff('month', c.cohort_month, a.m) as int) as month_offset, s.cohort_size
      from a join c using (CustomerID) join s using (cohort_month))
group by cohort_month, month_offset, cohort_size"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
with r as (select ProductID, sum(TotalAmount) as revenue from ({DISTINCT_ORDERS}) where ProductID is not null
           group by ProductID having sum(TotalAmount) is not null),
c as (select ProductID, Category from ({PRODUCT_HISTORY_SQL}) where valid_to is null),
k as (select c.Category, cast(row_number() over (partition by c.Category order by r.revenue desc, r.ProductID) as int)
             as rank, r.ProductID, r.revenue
      from r left join c using (ProductID))
select * from k where rank <= 10"""

PRODUCT_RATING_VS_SALES_SQL = f"""
with r as (select product_id as ProductID, count(*) as review_count, avg(rating) as avg_rating from reviews
           where product_id is not null group by product_id),
s as (select ProductID, count(distinct OrderID) as orders, sum(Quantity) as units, sum(TotalAmount) as revenue
      from ({DISTINCT_ORDERS}) where ProductID is not null group by ProductID)
select coalesce(r.ProductID, s.ProductID) as ProductID, coalesce(review_count, 0) as review_count, avg_rating,
       coalesce(orders, 0) as orders, units, revenue
from r full outer join s on r.ProductID = s.ProductID"""

PRODUCT_PAIR_AFFINITY_SQL = """
with b as (select distinct OrderID, ProductID from orders_data where OrderID is not null and ProductID is not null),
n as (select count(distinct OrderID) as baskets from b),
s as (select ProductID, count(*) as c from b group by ProductID),
p as (select x.ProductID as product_a, y.ProductID as product_b, count(*) as orders_together
      from b x join b y on x.OrderID = y.OrderID and x.ProductID < y.ProductID group by all having count(*) >= 5)
select product_a, product_b, orders_together, sa.c as orders_a, sb.c as orders_b,
       orders_together / sa.c as confidence_a_b, orders_together * n.baskets / (sa.c * sb.c) as lift
from p join s sa on sa.ProductID = product_a join s sb on sb.ProductID = product_b, n"""

CUSTOMER_PURCHASE_INTERVALS_SQL = """
with r as (select * from orders_data where CustomerID is not null and OrderDate is not null),
d as (select distinct CustomerID, OrderDate from r),
g as (select CustomerID, OrderDate, date_diff('day', lag(OrderDate) over (partition by CustomerID order by OrderDate),
                                               OrderDate) as gap from d),
a as (select CustomerID, count(*) as order_days, min(OrderDate) as first_order_date,
             max(OrderDate) as last_order_date, max(gap) as max_gap_days from g group by CustomerID),
o as (select CustomerID, count(distinct OrderID) as orders from r group by CustomerID)
select a.CustomerID, orders, order_days, first_order_date, last_order_date,
       date_diff('day', first_order_date, last_order_date) / (order_days - 1) as mean_days_between,
       cast(max_gap_days as int) as max_gap_days
from a join o using (CustomerID) where order_days >= 2"""

VERIFIED_REVIEWS_SQL = """
with f as (select CustomerID, ProductID, min(OrderDate) as d from orders_data
           where CustomerID is not null and ProductID is not null group by all)
select r.product_id, r.customer_id, r.timestamp, r.rating, f.d as first_purchase_date,
       coalesce(f.d <= cast(r.timestamp as date), false) as verified
from reviews r left join f on f.CustomerID = r.customer_id and f.ProductID = r.product_id"""

_REV = "cast(OrderQuantity * UnitPrice * (1 - UnitPriceDiscount) as decimal(38,4))"

ERP_SALES_BY_TERRITORY_MONTH_SQL = f"""
with f as ({ERP_FACT_SALES_SQL}),
o as (select date_trunc('month', OrderDate)::date as month, TerritoryID, SalesOrderID, count(*) as l,
             sum(TotalPrice) as r, max(TotalDue) as d from f group by all)
select month, TerritoryID, count(distinct SalesOrderID) as orders, sum(l) as lines,
       cast(sum(r) as decimal(38,0)) as line_revenue, cast(sum(d) as decimal(29,4)) as order_total_due
from o group by all"""

ERP_FULFILMENT_TIMES_SQL = f"""
select ShipMethodID, count(*) as orders, count(ShipDate) as shipped,
       avg(case when ShipDate is not null then DaysToSalesShip end) as mean_days_to_ship,
       max(case when ShipDate is not null then DaysToSalesShip end) as max_days_to_ship,
       count(*) filter (where ShipDate is not null and ShipDate > DueDate) as late,
       case when count(ShipDate) > 0 then
         (count(*) filter (where ShipDate is not null and ShipDate > DueDate)) / count(ShipDate) end as late_share
from ({ORDER_HEADER_HISTORY_SQL}) where valid_to is null group by ShipMethodID"""

ERP_ORDER_TOTAL_RECONCILIATION_SQL = f"""
with h as (select SalesOrderID, SubTotal from ({ORDER_HEADER_HISTORY_SQL}) where valid_to is null),
l as (select SalesOrderID, count(*) as lines, cast(sum({_REV}) as decimal(38,4)) as line_sum
      from ({ORDER_LINE_HISTORY_SQL}) where valid_to is null group by SalesOrderID)
select h.SalesOrderID, h.SubTotal, coalesce(l.lines, 0) as lines, l.line_sum,
       cast(h.SubTotal - l.line_sum as decimal(38,4)) as difference, h.SubTotal - l.line_sum = 0 as matches
from h left join l using (SalesOrderID)"""

ERP_PRODUCT_MARGIN_SQL = f"""
select ProductLine, count(*) as products, count(*) filter (where ListPrice > 0) as priced,
       avg(cast(ListPrice as double)) as mean_list_price, avg(cast(StandardCost as double)) as mean_standard_cost,
       avg(case when ListPrice > 0 then cast((ListPrice - StandardCost) / ListPrice * 100 as double) end)
         as mean_margin_pct
from ({DIM_PRODUCT_SQL}) group by ProductLine"""

ERP_TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
with t as (select CustomerID, count(*) as orders, cast(sum(TotalDue) as decimal(29,4)) as total_due
           from ({ORDER_HEADER_HISTORY_SQL}) where valid_to is null group by CustomerID)
select cast(row_number() over (order by total_due desc, CustomerID) as int) as rank, CustomerID, orders, total_due
from t order by total_due desc, CustomerID limit 20"""

ERP_LINE_COST_AT_ORDER_TIME_SQL = f"""
with f as ({ERP_FACT_SALES_SQL}), p as ({ERP_PRODUCT_HISTORY_SQL})
select f.SalesOrderDetailID, f.SalesOrderID, f.ProductID, f.OrderDate, p.StandardCost, {_REV} as revenue,
       cast(OrderQuantity * p.StandardCost as decimal(38,4)) as cost,
       cast({_REV} - cast(OrderQuantity * p.StandardCost as decimal(38,4)) as decimal(38,4)) as margin
from f left join p on p.ProductID = f.ProductID and p.valid_from <= cast(f.OrderDate as timestamp)
     and (p.valid_to is null or cast(f.OrderDate as timestamp) < p.valid_to)"""

ERP_ORDER_STATUS_TRANSITIONS_SQL = f"""
with t as (select SalesOrderID, lag(Status) over (partition by SalesOrderID order by valid_from) as from_status,
                  Status as to_status,
                  lag(valid_from) over (partition by SalesOrderID order by valid_from) as prev
           from ({ORDER_HEADER_HISTORY_SQL}))
select from_status, to_status, count(*) as transitions, count(distinct SalesOrderID) as orders
from t where prev is not null group by all"""

ERP_CUSTOMER_ADDRESS_CHANGES_SQL = f"""
with h as (select *, first_value(AddressID) over (partition by CustomerID order by valid_from
                    rows between unbounded preceding and unbounded following) as f,
                  lag(valid_from) over (partition by CustomerID order by valid_from) is not null
                  and lag(AddressID) over (partition by CustomerID order by valid_from) is distinct from AddressID
                  as ch
           from ({ERP_CUSTOMER_HISTORY_SQL}))
select CustomerID, count(*) as versions, count(distinct AddressID) as distinct_addresses, any_value(f) as first_address_id,
       max(case when valid_to is null then AddressID end) as current_address_id, count(*) filter (where ch) as changes
from h group by CustomerID having count(distinct AddressID) >= 2"""

PRODUCT_PRICE_CHANGES_SQL = f"""
with p as (select ProductID, valid_from as changed_at,
                  lag(UnitPrice) over (partition by ProductID order by valid_from) as old_price,
                  UnitPrice as new_price, lag(valid_from) over (partition by ProductID order by valid_from) as prev
           from ({PRODUCT_HISTORY_SQL}))
select ProductID, changed_at, old_price, new_price,
       case when old_price <> 0 then cast(new_price - old_price as double) / cast(old_price as double) * 100 end
         as pct_change
from p where prev is not null and old_price is distinct from new_price"""


def _orphans(child: str, col: str, parent: str, pkey: str) -> str:
    return (f"select '{child}.{col}->{parent}' as relation, count(*) as checked_rows, "
            f"count(*) filter (where {col} not in (select {pkey} from {parent} where {pkey} is not null)) "
            f"as orphan_rows from {child} where {col} is not null")


ORPHAN_REFERENCES_SQL = "\nunion all\n".join(_orphans(*r) for r in (
    ("orders_data", "ProductID", "products_data", "ProductID"),
    ("orders_data", "CustomerID", "customers_data", "CustomerID"),
    ("reviews", "product_id", "products_data", "ProductID"),
    ("reviews", "customer_id", "customers_data", "CustomerID"),
    ("weblogs", "user_id", "customers_data", "CustomerID"),
    ("erp_customer", "AddressID", "address", "AddressID"),
    ("salesorderheader", "CustomerID", "erp_customer", "CustomerID"),
    ("salesorderdetail", "SalesOrderID", "salesorderheader", "SalesOrderID"),
    ("salesorderdetail", "ProductID", "product", "ProductID"),
    ("product", "ProductModelID", "productmodel", "ProductModelID")))

PRODUCT_STOCK_POSITION_SQL = """
with r as (select ProductID, extracted_at as reported_at, Stock as reported_stock from products_data
           where ProductID is not null and Stock is not null and extracted_at < timestamp '2025-01-01'
           qualify row_number() over (partition by ProductID order by extracted_at desc) = 1),
s as (select r.*, coalesce((select sum(Quantity) from (select distinct * from orders_data) o
                            where o.ProductID = r.ProductID and o.OrderDate >= cast(r.reported_at as date)
                              and o.OrderDate < date '2025-01-01'), 0)::bigint as units_sold from r)
select *, reported_stock - units_sold as expected_stock,
       case when units_sold <= 0 then null when reported_stock < units_sold then 0
            else (reported_stock - units_sold) / (units_sold / date_diff('day', cast(reported_at as date), date '2025-01-01'))
       end::double as days_left
from s"""

_SALES_DAYS = "select distinct * from orders_data where OrderDate is not null"
PRICE_CHANGE_IMPACT_SQL = f"""
with c as ({PRODUCT_PRICE_CHANGES_SQL}),
s as (
  select c.ProductID, c.changed_at,
         coalesce(sum(o.Quantity) filter (where o.OrderDate < c.changed_at::date), 0) as ub,
         coalesce(sum(o.Quantity) filter (where o.OrderDate >= c.changed_at::date), 0) as ua,
         coalesce(sum(o.TotalAmount) filter (where o.OrderDate < c.changed_at::date), 0) as rb,
         coalesce(sum(o.TotalAmount) filter (where o.OrderDate >= c.changed_at::date), 0) as ra
  from c left join ({_SALES_DAYS}) o on o.ProductID = c.ProductID
    and o.OrderDate >= c.changed_at::date - 90 and o.OrderDate < c.changed_at::date + 90
  group by all)
select c.ProductID, c.changed_at, c.old_price, c.new_price, s.ub as units_before, s.ua as units_after,
       s.rb as revenue_before, s.ra as revenue_after,
       case when c.old_price <> 0 and s.ub <> 0 then
         cast((s.ua - s.ub) as double) / s.ub / (cast(c.new_price - c.old_price as double) / cast(c.old_price as double)) end as elasticity
from c join s using (ProductID, changed_at)"""
