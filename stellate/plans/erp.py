"""ERP warehouse: six timestamp-rule histories, then customer, product and order marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import days_between, round_half_away
from ..operators.history import current_versions, fold_by_timestamp
from ..operators.keys import gap_free_key
from ..sources.raw import read_source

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


# --- prepared extracts (filters and projections before folding) --------------------------------

def prepare_address(address: DataFrame) -> DataFrame:
    return address.filter(F.col("AddressID").isNotNull()).select(
        "AddressID", F.col("AddressLine1").alias("AddressLine"), "City", "StateProvinceID", "PostalCode",
        "ModifiedDate", "extracted_at")


def address_quarantine(address: DataFrame) -> DataFrame:
    """Address rows set aside because their key is null."""
    return address.filter(F.col("AddressID").isNull())


def prepare_customer(customer: DataFrame) -> DataFrame:
    return customer.select(*CUSTOMER_COLUMNS, "extracted_at")


def prepare_model(model: DataFrame) -> DataFrame:
    return model.filter(F.col("ProductModelID").isNotNull()).select(
        "ProductModelID", F.col("Name").alias("ModelName"), "ModifiedDate", "extracted_at")


def prepare_line(detail: DataFrame) -> DataFrame:
    return detail.filter(F.col("SalesOrderID").isNotNull()).select(
        "SalesOrderID", "SalesOrderDetailID", "CarrierTrackingNumber", F.col("OrderQty").alias("OrderQuantity"),
        "ProductID", "SpecialOfferID", "UnitPrice", "UnitPriceDiscount",
        round_half_away("LineTotal", 0).cast("decimal(38,0)").alias("TotalPrice"), "ModifiedDate", "extracted_at")


def prepare_header(header: DataFrame) -> DataFrame:
    order, due, ship = (F.col(c).cast("date") for c in ("OrderDate", "DueDate", "ShipDate"))
    derived = {"OrderDate": order, "DueDate": due, "ShipDate": ship,
               "DaysToSaleDue": days_between(order, due).cast("int"),
               "DaysToSalesShip": days_between(order, ship).cast("int")}
    return header.filter(F.col("SalesOrderID").isNotNull()).select(
        *[derived[c].alias(c) if c in derived else F.col(c) for c in HEADER_COLUMNS], "extracted_at")


def prepare_product(product: DataFrame) -> DataFrame:
    """Drop products without a model, then impute from the same extract's remaining rows.

    Null unit codes take the extract's most frequent code (ties to the smallest),
    a null weight the extract's mean weight (6 places, halves away from zero) and
    zero manufacturing days become one. The statistics are one grouped pass with
    one row per extract, broadcast back on ``extracted_at``.
    """
    rows = product.filter(F.col("ProductModelID").isNotNull())
    stats = rows.groupBy("extracted_at").agg(
        F.mode("SizeUnitMeasureCode", True).alias("_size_mode"),
        F.mode("WeightUnitMeasureCode", True).alias("_weight_mode"),
        F.avg("Weight").cast("decimal(12,6)").alias("_weight_mean"))
    days = F.col("DaysToManufacture")
    return rows.join(F.broadcast(stats), "extracted_at").select(
        "ProductID", F.col("Name").alias("ProductName"), "ProductNumber", "MakeFlag", "FinishedGoodsFlag", "Color",
        "SafetyStockLevel", "ReorderPoint", "StandardCost", "ListPrice", F.col("Size").alias("ProductSize"),
        F.coalesce("SizeUnitMeasureCode", "_size_mode").alias("SizeUnitMeasureCode"),
        F.coalesce("WeightUnitMeasureCode", "_weight_mode").alias("WeightUnitMeasureCode"),
        F.coalesce(F.col("Weight").cast("decimal(12,6)"), F.col("_weight_mean")).alias("Weight"),
        F.when(days == 0, F.lit(1)).otherwise(days).alias("DaysToManufacture"),
        "ProductLine", F.col("Class").alias("ProductClass"), F.col("Style").alias("ProductStyle"),
        "ProductSubcategoryID", "ProductModelID", "SellStartDate", "SellEndDate", "ModifiedDate", "extracted_at")


# The six sources: raw name -> (key, prepare step, carried columns).
ERP_HISTORIES = {
    "address": ("AddressID", prepare_address, ADDRESS_COLUMNS),
    "erp_customer": ("CustomerID", prepare_customer, CUSTOMER_COLUMNS),
    "product": ("ProductID", prepare_product, PRODUCT_COLUMNS),
    "productmodel": ("ProductModelID", prepare_model, MODEL_COLUMNS),
    "salesorderdetail": ("SalesOrderDetailID", prepare_line, LINE_COLUMNS),
    "salesorderheader": ("SalesOrderID", prepare_header, HEADER_COLUMNS),
}


def build_history(source: str, raw: DataFrame) -> DataFrame:
    key, prepare, columns = ERP_HISTORIES[source]
    return fold_by_timestamp(prepare(raw), key, columns)


def _history(spark: SparkSession, root: str, source: str) -> DataFrame:
    return build_history(source, read_source(spark, root, source))


def erp_address_history(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root, "address")


def erp_address_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Address rows of every extract that the history sets aside, whole and as delivered, for repair."""
    return address_quarantine(read_source(spark, root, "address"))


def erp_customer_history(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root, "erp_customer")


def erp_product_history(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root, "product")


def erp_product_model_history(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root, "productmodel")


def erp_order_line_history(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root, "salesorderdetail")


def erp_order_header_history(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root, "salesorderheader")


# --- marts ---------------------------------------------------------------------------------------

def build_dim_customers(customer_history: DataFrame, address_history: DataFrame) -> DataFrame:
    """Every customer version with an AddressID times every version of that address."""
    c = customer_history.filter(F.col("AddressID").isNotNull()).select(
        "CustomerID", "AddressID", "StoreID", "TerritoryID", "AccountNumber",
        F.col("ModifiedDate").alias("CustomerModifiedDate"))
    a = address_history.select(F.col("AddressID").alias("_a_id"), "AddressLine", "City", "StateProvinceID",
                               "PostalCode", F.col("ModifiedDate").alias("AddressModifiedDate"))
    joined = c.join(a, F.col("AddressID") == F.col("_a_id"), "left").drop("_a_id")
    keyed = gap_free_key(joined, ["CustomerID", "CustomerModifiedDate", "AddressModifiedDate"], "customer_sk")
    return keyed.select("customer_sk", *joined.columns)


def build_dim_product(product_history: DataFrame, model_history: DataFrame) -> DataFrame:
    """Open product versions with their open model's change date."""
    p = current_versions(product_history)
    m = current_versions(model_history).select(F.col("ProductModelID").alias("_m_id"),
                                               F.col("ModifiedDate").alias("ModelModifiedDate"))
    joined = p.join(m, F.col("ProductModelID") == F.col("_m_id"), "left")
    cols = [c for c in PRODUCT_COLUMNS if c not in ("SellStartDate", "SellEndDate", "ModifiedDate")]
    shaped = joined.select(*cols, "ModelModifiedDate", "SellStartDate", "SellEndDate",
                           F.col("ModifiedDate").alias("ProductModifiedDate"))
    keyed = gap_free_key(shaped, ["ProductID"], "Product_SK")
    return keyed.select("Product_SK", *shaped.columns)


def current_lines_with_headers(line_history: DataFrame, header_history: DataFrame) -> DataFrame:
    """Open line versions whose order has an open header version (inner join; others drop).

    Each order key has exactly one open header version by construction of the
    history, so the join cannot multiply lines.
    """
    lines = current_versions(line_history).drop("ModifiedDate", "valid_from", "valid_to", "scd_id")
    headers = current_versions(header_history).select(
        F.col("SalesOrderID").alias("_h_order"),
        *[F.col(c).alias(f"_h_{c}") for c in HEADER_COLUMNS if c != "SalesOrderID"])
    return lines.join(headers, F.col("SalesOrderID") == F.col("_h_order"), "inner")


def build_dim_orders(line_history: DataFrame, product_history: DataFrame, header_history: DataFrame) -> DataFrame:
    joined = current_lines_with_headers(line_history, header_history)
    prod = current_versions(product_history).select(F.col("ProductID").alias("_p_id"), "StandardCost", "ListPrice")
    with_prod = joined.join(prod, F.col("ProductID") == F.col("_p_id"), "left")
    header_cols = ("CustomerID", "SalesPersonID", "TerritoryID", "BillToAddressID", "ShipToAddressID",
                   "ShipMethodID", "CreditCardID", "CurrencyRateID", "SubTotal", "TaxAmt", "Freight", "TotalDue")
    return with_prod.select(
        "SalesOrderID", "SalesOrderDetailID", "OrderQuantity", "SpecialOfferID", "UnitPrice", "UnitPriceDiscount",
        "TotalPrice", F.col("_p_id").alias("ProductID"), "StandardCost", "ListPrice",
        *[F.col(f"_h_{c}").alias(c) for c in header_cols])


def build_erp_fact_sales(line_history: DataFrame, header_history: DataFrame) -> DataFrame:
    joined = current_lines_with_headers(line_history, header_history)
    h = {c: F.col(f"_h_{c}").alias(c) for c in ("OrderDate", "DueDate", "ShipDate", "Freight", "Status",
                                                 "CustomerID", "SalesPersonID", "TerritoryID", "TotalDue", "TaxAmt")}
    return joined.select(
        "SalesOrderID", h["OrderDate"], h["DueDate"], h["ShipDate"], h["Freight"], h["Status"], h["CustomerID"],
        h["SalesPersonID"], h["TerritoryID"], h["TotalDue"], "TotalPrice", "SalesOrderDetailID", "ProductID",
        "OrderQuantity", h["TaxAmt"], "UnitPriceDiscount", "UnitPrice")


def erp_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_customers(erp_customer_history(spark, root), erp_address_history(spark, root))


def erp_dim_product(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_product(erp_product_history(spark, root), erp_product_model_history(spark, root))


def erp_dim_orders(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_orders(erp_order_line_history(spark, root), erp_product_history(spark, root),
                            erp_order_header_history(spark, root))


def erp_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return build_erp_fact_sales(erp_order_line_history(spark, root), erp_order_header_history(spark, root))
