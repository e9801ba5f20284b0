"""Declared schemas of the twelve raw sources.

Extracts are read with these schemas instead of inferring them, so a drifted
file fails at read time rather than producing silently different types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_D, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    # retail
    "customers_data": _schema(
        ("CustomerID", _L), ("CustomerName", _S), ("Email", _S), ("Location", _S),
        ("SignupDate", _D), ("extracted_at", _TS)),
    "products_data": _schema(
        ("ProductID", _L), ("ProductName", _S), ("Category", _S), ("Stock", _I),
        ("UnitPrice", T.DecimalType(18, 2)), ("extracted_at", _TS)),
    "orders_data": _schema(
        ("OrderID", _L), ("OrderDate", _D), ("CustomerID", _L), ("ProductID", _L),
        ("Quantity", _I), ("TotalAmount", T.DecimalType(18, 2)), ("PaymentMethod", _S)),
    "reviews": _schema(
        ("product_id", _L), ("customer_id", _L), ("rating", _I), ("review_text", _S),
        ("timestamp", _TS)),
    "social_media": _schema(
        ("timestamp", _TS), ("platform", _S), ("content", _S), ("sentiment", _S),
        ("loaded_at", _TS)),
    "weblogs": _schema(
        ("user_id", _L), ("page", _S), ("action", _S), ("event_ts", _TS), ("ingested_at", _TS)),
    # erp
    "address": _schema(
        ("AddressID", _L), ("AddressLine1", _S), ("AddressLine2", _S), ("City", _S),
        ("StateProvinceID", _L), ("PostalCode", _S), ("ModifiedDate", _TS), ("extracted_at", _TS)),
    "erp_customer": _schema(
        ("CustomerID", _L), ("PersonID", _L), ("StoreID", _L), ("TerritoryID", _L),
        ("AccountNumber", _S), ("AddressID", _L), ("ModifiedDate", _TS), ("extracted_at", _TS)),
    "product": _schema(
        ("ProductID", _L), ("Name", _S), ("ProductNumber", _S), ("MakeFlag", _B),
        ("FinishedGoodsFlag", _B), ("Color", _S), ("SafetyStockLevel", _I), ("ReorderPoint", _I),
        ("StandardCost", T.DecimalType(19, 4)), ("ListPrice", T.DecimalType(19, 4)), ("Size", _S),
        ("SizeUnitMeasureCode", _S), ("WeightUnitMeasureCode", _S), ("Weight", T.DecimalType(8, 2)),
        ("DaysToManufacture", _I), ("ProductLine", _S), ("Class", _S), ("Style", _S),
        ("ProductSubcategoryID", _L), ("ProductModelID", _L), ("SellStartDate", _TS),
        ("SellEndDate", _TS), ("DiscontinuedDate", _TS), ("ModifiedDate", _TS), ("extracted_at", _TS)),
    "productmodel": _schema(
        ("ProductModelID", _L), ("Name", _S), ("CatalogDescription", _S), ("ModifiedDate", _TS),
        ("extracted_at", _TS)),
    "salesorderheader": _schema(
        ("SalesOrderID", _L), ("RevisionNumber", _I), ("OrderDate", _TS), ("DueDate", _TS),
        ("ShipDate", _TS), ("Status", _I), ("OnlineOrderFlag", _B), ("SalesOrderNumber", _S),
        ("PurchaseOrderNumber", _S), ("AccountNumber", _S), ("CustomerID", _L), ("SalesPersonID", _L),
        ("TerritoryID", _L), ("BillToAddressID", _L), ("ShipToAddressID", _L), ("ShipMethodID", _L),
        ("CreditCardID", _L), ("CreditCardApprovalCode", _S), ("CurrencyRateID", _L),
        ("SubTotal", T.DecimalType(19, 4)), ("TaxAmt", T.DecimalType(19, 4)),
        ("Freight", T.DecimalType(19, 4)), ("TotalDue", T.DecimalType(19, 4)), ("Comment", _S),
        ("ModifiedDate", _TS), ("extracted_at", _TS)),
    "salesorderdetail": _schema(
        ("SalesOrderID", _L), ("SalesOrderDetailID", _L), ("CarrierTrackingNumber", _S),
        ("OrderQty", _I), ("ProductID", _L), ("SpecialOfferID", _L),
        ("UnitPrice", T.DecimalType(19, 2)), ("UnitPriceDiscount", T.DecimalType(19, 2)),
        ("LineTotal", T.DecimalType(38, 4)), ("ModifiedDate", _TS), ("extracted_at", _TS)),
}

RETAIL_SOURCES = ("customers_data", "products_data", "orders_data", "reviews", "social_media", "weblogs")
ERP_SOURCES = ("address", "erp_customer", "product", "productmodel", "salesorderheader", "salesorderdetail")
SNAPSHOT_SOURCES = ("customers_data", "products_data") + tuple(
    s for s in ERP_SOURCES)
