"""Reference SQL (DuckDB dialect) stating what the ERP datasets return."""

TS_TEXT = "strftime({c}, '%Y-%m-%d %H:%M:%S.%f')"


def timestamp_history(prepared: str, key: str, columns: tuple[str, ...]) -> str:
    """History of a timestamp-rule source given a query of its prepared rows."""
    cols = ", ".join(columns)
    return f"""
with r as (select {cols}, extracted_at from ({prepared}) where {key} is not null
           qualify row_number() over (partition by {key}, extracted_at order by ModifiedDate desc, {cols}) = 1),
f as (select *, max(ModifiedDate) over (partition by {key} order by extracted_at
                                        rows between unbounded preceding and 1 preceding) as _open
      from r),
o as (select * from f where _open is null or ModifiedDate > _open)
select {cols}, ModifiedDate as valid_from,
       lead(ModifiedDate) over (partition by {key} order by ModifiedDate) as valid_to,
       md5(cast({key} as varchar) || '|' || {TS_TEXT.format(c='ModifiedDate')}) as scd_id
from o"""


ADDRESS_QUARANTINE_SQL = "select * from address where AddressID is null"
ADDRESS_PREPARED = """select AddressID, AddressLine1 as AddressLine, City, StateProvinceID, PostalCode, ModifiedDate,
       extracted_at from address where AddressID is not null"""
CUSTOMER_PREPARED = """select CustomerID, AddressID, StoreID, TerritoryID, AccountNumber, ModifiedDate, extracted_at
       from erp_customer"""
MODEL_PREPARED = """select ProductModelID, Name as ModelName, ModifiedDate, extracted_at from productmodel
       where ProductModelID is not null"""
LINE_PREPARED = """select SalesOrderID, SalesOrderDetailID, CarrierTrackingNumber, OrderQty as OrderQuantity, ProductID,
       SpecialOfferID, UnitPrice, UnitPriceDiscount, cast(round(LineTotal, 0) as decimal(38,0)) as TotalPrice,
       ModifiedDate, extracted_at from salesorderdetail where SalesOrderID is not null"""
HEADER_PREPARED = """select SalesOrderID, RevisionNumber, cast(OrderDate as date) as OrderDate, cast(DueDate as date) as DueDate,
       cast(ShipDate as date) as ShipDate,
       cast(date_diff('day', cast(OrderDate as date), cast(DueDate as date)) as int) as DaysToSaleDue,
       cast(date_diff('day', cast(OrderDate as date), cast(ShipDate as date)) as int) as DaysToSalesShip,
       Status, OnlineOrderFlag, SalesOrderNumber, PurchaseOrderNumber, AccountNumber, CustomerID, SalesPersonID,
       TerritoryID, BillToAddressID, ShipToAddressID, ShipMethodID, CreditCardID, CreditCardApprovalCode,
       CurrencyRateID, SubTotal, TaxAmt, Freight, TotalDue, ModifiedDate, extracted_at
       from salesorderheader where SalesOrderID is not null"""
PRODUCT_PREPARED = """
with p as (select * from product where ProductModelID is not null),
sm as (select extracted_at, SizeUnitMeasureCode as v,
              row_number() over (partition by extracted_at order by count(*) desc, SizeUnitMeasureCode) as rn
       from p where SizeUnitMeasureCode is not null group by extracted_at, SizeUnitMeasureCode),
wm as (select extracted_at, WeightUnitMeasureCode as v,
              row_number() over (partition by extracted_at order by count(*) desc, WeightUnitMeasureCode) as rn
       from p where WeightUnitMeasureCode is not null group by extracted_at, WeightUnitMeasureCode),
wt as (select extracted_at, cast(avg(Weight) as decimal(12,6)) as v from p group by extracted_at)
select ProductID, Name as ProductName, ProductNumber, MakeFlag, FinishedGoodsFlag, Color, SafetyStockLevel,
       ReorderPoint, StandardCost, ListPrice, Size as ProductSize,
       coalesce(SizeUnitMeasureCode, sm.v) as SizeUnitMeasureCode,
       coalesce(WeightUnitMeasureCode, wm.v) as WeightUnitMeasureCode,
       coalesce(cast(Weight as decimal(12,6)), wt.v) as Weight,
       case when DaysToManufacture = 0 then 1 else DaysToManufacture end as DaysToManufacture,
       ProductLine, Class as ProductClass, Style as ProductStyle, ProductSubcategoryID, ProductModelID,
       SellStartDate, SellEndDate, ModifiedDate, p.extracted_at
from p left join sm on sm.extracted_at = p.extracted_at and sm.rn = 1
       left join wm on wm.extracted_at = p.extracted_at and wm.rn = 1
       left join wt on wt.extracted_at = p.extracted_at"""

ADDRESS_COLUMNS = ("AddressID", "AddressLine", "City", "StateProvinceID", "PostalCode", "ModifiedDate")
CUSTOMER_COLUMNS = ("CustomerID", "AddressID", "StoreID", "TerritoryID", "AccountNumber", "ModifiedDate")
MODEL_COLUMNS = ("ProductModelID", "ModelName", "ModifiedDate")
LINE_COLUMNS = ("SalesOrderID", "SalesOrderDetailID", "CarrierTrackingNumber", "OrderQuantity", "ProductID",
                "SpecialOfferID", "UnitPrice", "UnitPriceDiscount", "TotalPrice", "ModifiedDate")
HEADER_COLUMNS = ("SalesOrderID", "RevisionNumber", "OrderDate", "DueDate", "ShipDate", "DaysToSaleDue",
                  "DaysToSalesShip", "Status", "OnlineOrderFlag", "SalesOrderNumber", "PurchaseOrderNumber",
                  "AccountNumber", "CustomerID", "SalesPersonID", "TerritoryID", "BillToAddressID",
                  "ShipToAddressID", "ShipMethodID", "CreditCardID", "CreditCardApprovalCode", "CurrencyRateID",
                  "SubTotal", "TaxAmt", "Freight", "TotalDue", "ModifiedDate")
PRODUCT_COLUMNS = ("ProductID", "ProductName", "ProductNumber", "MakeFlag", "FinishedGoodsFlag", "Color",
                   "SafetyStockLevel", "ReorderPoint", "StandardCost", "ListPrice", "ProductSize",
                   "SizeUnitMeasureCode", "WeightUnitMeasureCode", "Weight", "DaysToManufacture", "ProductLine",
                   "ProductClass", "ProductStyle", "ProductSubcategoryID", "ProductModelID", "SellStartDate",
                   "SellEndDate", "ModifiedDate")

ADDRESS_HISTORY_SQL = timestamp_history(ADDRESS_PREPARED, "AddressID", ADDRESS_COLUMNS)
CUSTOMER_HISTORY_SQL = timestamp_history(CUSTOMER_PREPARED, "CustomerID", CUSTOMER_COLUMNS)
PRODUCT_HISTORY_SQL = timestamp_history(PRODUCT_PREPARED, "ProductID", PRODUCT_COLUMNS)
PRODUCT_MODEL_HISTORY_SQL = timestamp_history(MODEL_PREPARED, "ProductModelID", MODEL_COLUMNS)
ORDER_LINE_HISTORY_SQL = timestamp_history(LINE_PREPARED, "SalesOrderDetailID", LINE_COLUMNS)
ORDER_HEADER_HISTORY_SQL = timestamp_history(HEADER_PREPARED, "SalesOrderID", HEADER_COLUMNS)

DIM_CUSTOMERS_SQL = f"""
with c as (select * from ({CUSTOMER_HISTORY_SQL}) where AddressID is not null),
a as ({ADDRESS_HISTORY_SQL}),
j as (select c.CustomerID, c.AddressID, c.StoreID, c.TerritoryID, c.AccountNumber,
             c.ModifiedDate as CustomerModifiedDate, a.AddressLine, a.City, a.StateProvinceID, a.PostalCode,
             a.ModifiedDate as AddressModifiedDate
      from c left join a on a.AddressID = c.AddressID)
select cast(row_number() over (order by CustomerID nulls last, CustomerModifiedDate nulls last,
                               AddressModifiedDate nulls last) as bigint) as customer_sk, * from j"""

DIM_PRODUCT_SQL = f"""
with p as (select * from ({PRODUCT_HISTORY_SQL}) where valid_to is null),
m as (select * from ({PRODUCT_MODEL_HISTORY_SQL}) where valid_to is null)
select cast(row_number() over (order by p.ProductID) as bigint) as Product_SK, p.ProductID, ProductName,
       ProductNumber, MakeFlag, FinishedGoodsFlag, Color, SafetyStockLevel, ReorderPoint, StandardCost, ListPrice,
       ProductSize, SizeUnitMeasureCode, WeightUnitMeasureCode, Weight, DaysToManufacture, ProductLine,
       ProductClass, ProductStyle, ProductSubcategoryID, p.ProductModelID, m.ModifiedDate as ModelModifiedDate,
       SellStartDate, SellEndDate, p.ModifiedDate as ProductModifiedDate
from p left join m on m.ProductModelID = p.ProductModelID"""

_CURRENT_LINES = f"""
l as (select * from ({ORDER_LINE_HISTORY_SQL}) where valid_to is null),
h as (select * from ({ORDER_HEADER_HISTORY_SQL}) where valid_to is null)"""

DIM_ORDERS_SQL = f"""
with {_CURRENT_LINES},
p as (select * from ({PRODUCT_HISTORY_SQL}) where valid_to is null)
select l.SalesOrderID, l.SalesOrderDetailID, l.OrderQuantity, l.SpecialOfferID, l.UnitPrice, l.UnitPriceDiscount,
       l.TotalPrice, p.ProductID, p.StandardCost, p.ListPrice, h.CustomerID, h.SalesPersonID, h.TerritoryID,
       h.BillToAddressID, h.ShipToAddressID, h.ShipMethodID, h.CreditCardID, h.CurrencyRateID, h.SubTotal,
       h.TaxAmt, h.Freight, h.TotalDue
from l join h on h.SalesOrderID = l.SalesOrderID left join p on p.ProductID = l.ProductID"""

ERP_FACT_SALES_SQL = f"""
with {_CURRENT_LINES}
select l.SalesOrderID, h.OrderDate, h.DueDate, h.ShipDate, h.Freight, h.Status, h.CustomerID, h.SalesPersonID,
       h.TerritoryID, h.TotalDue, l.TotalPrice, l.SalesOrderDetailID, l.ProductID, l.OrderQuantity, h.TaxAmt,
       l.UnitPriceDiscount, l.UnitPrice
from l join h on h.SalesOrderID = l.SalesOrderID"""
