"""ERP reports over the histories and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import month_start
from ..operators.history import current_versions
from ..operators.joins import point_in_time_join
from ..sources.raw import read_source
from . import erp


def _line_revenue(qty: str = "OrderQuantity", price: str = "UnitPrice", discount: str = "UnitPriceDiscount"):
    """OrderQuantity x UnitPrice x (1 - UnitPriceDiscount), exact in decimals."""
    return (F.col(qty).cast("decimal(10,0)") * F.col(price) * (F.lit(1) - F.col(discount))).cast("decimal(38,4)")


def erp_sales_by_territory_month(spark: SparkSession, root: str) -> DataFrame:
    """Sales per order month and territory; each order's header total counted once.

    Lines are first reduced to one row per order (map-side), so the header
    amount is summed once per order and a big order never fans out.
    """
    fact = erp.erp_fact_sales(spark, root)
    per_order = fact.groupBy(month_start("OrderDate").alias("month"), "TerritoryID", "SalesOrderID").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("TotalPrice").alias("_revenue"), F.max("TotalDue").alias("_due"))
    return per_order.groupBy("month", "TerritoryID").agg(
        F.count_distinct("SalesOrderID").alias("orders"), F.sum("_lines").alias("lines"),
        F.sum("_revenue").cast("decimal(38,0)").alias("line_revenue"),
        F.sum("_due").cast("decimal(29,4)").alias("order_total_due"))


def erp_fulfilment_times(spark: SparkSession, root: str) -> DataFrame:
    headers = current_versions(erp.erp_order_header_history(spark, root))
    shipped = F.col("ShipDate").isNotNull()
    out = headers.groupBy("ShipMethodID").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(shipped).alias("shipped"),
        F.avg(F.when(shipped, F.col("DaysToSalesShip").cast("double"))).alias("mean_days_to_ship"),
        F.max(F.when(shipped, F.col("DaysToSalesShip"))).alias("max_days_to_ship"),
        F.count_if(shipped & (F.col("ShipDate") > F.col("DueDate"))).alias("late"))
    return out.withColumn("late_share", F.when(F.col("shipped") > 0, F.col("late") / F.col("shipped")))


def erp_order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    headers = current_versions(erp.erp_order_header_history(spark, root)).select("SalesOrderID", "SubTotal")
    lines = (current_versions(erp.erp_order_line_history(spark, root)).groupBy("SalesOrderID")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum(_line_revenue()).cast("decimal(38,4)").alias("line_sum")))
    joined = headers.join(lines, "SalesOrderID", "left")
    diff = (F.col("SubTotal") - F.col("line_sum")).cast("decimal(38,4)")
    return joined.select("SalesOrderID", "SubTotal", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                         "line_sum", diff.alias("difference"), (diff == 0).alias("matches"))


def erp_product_margin(spark: SparkSession, root: str) -> DataFrame:
    products = current_versions(erp.erp_product_history(spark, root))
    priced = F.col("ListPrice") > 0
    pct = (F.col("ListPrice") - F.col("StandardCost")) / F.col("ListPrice") * 100
    return products.groupBy("ProductLine").agg(
        F.count(F.lit(1)).alias("products"), F.count_if(priced).alias("priced"),
        F.avg(F.col("ListPrice").cast("double")).alias("mean_list_price"),
        F.avg(F.col("StandardCost").cast("double")).alias("mean_standard_cost"),
        F.avg(F.when(priced, pct.cast("double"))).alias("mean_margin_pct"))


def erp_top_customers_by_revenue(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest total due over their current orders (a top-k report).

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge of
    ``k`` rows per partition; the final rank is numbered over those ``k`` rows.
    """
    headers = current_versions(erp.erp_order_header_history(spark, root))
    totals = headers.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("orders"),
                                               F.sum("TotalDue").cast("decimal(29,4)").alias("total_due"))
    top = totals.orderBy(F.desc("total_due"), F.asc("CustomerID")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_due"), F.asc("CustomerID"))).cast("int")
    return top.select(rank.alias("rank"), "CustomerID", "orders", "total_due")


def erp_line_cost_at_order_time(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines against the product's standard cost valid on the order date."""
    fact = erp.erp_fact_sales(spark, root)
    products = erp.erp_product_history(spark, root)
    joined = point_in_time_join(fact, products, "ProductID", "ProductID", F.col("OrderDate").cast("timestamp_ntz"),
                                ["StandardCost"])
    revenue = _line_revenue()
    cost = (F.col("OrderQuantity").cast("decimal(10,0)") * F.col("_h_StandardCost")).cast("decimal(38,4)")
    return joined.select("SalesOrderDetailID", "SalesOrderID", "ProductID", "OrderDate",
                         F.col("_h_StandardCost").alias("StandardCost"), revenue.alias("revenue"), cost.alias("cost"),
                         (revenue - cost).cast("decimal(38,4)").alias("margin"))


def erp_order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    history = erp.erp_order_header_history(spark, root)
    prev = F.lag("Status").over(Window.partitionBy("SalesOrderID").orderBy("valid_from"))
    moves = history.select("SalesOrderID", prev.alias("from_status"), F.col("Status").alias("to_status"),
                           F.lag("valid_from").over(Window.partitionBy("SalesOrderID").orderBy("valid_from"))
                           .alias("_prev_from"))
    return (moves.filter(F.col("_prev_from").isNotNull()).groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("SalesOrderID").alias("orders")))


def erp_customer_address_changes(spark: SparkSession, root: str) -> DataFrame:
    history = erp.erp_customer_history(spark, root)
    w = Window.partitionBy("CustomerID").orderBy("valid_from")
    marked = history.select(
        "CustomerID", "AddressID", "valid_from", "valid_to",
        F.first("AddressID").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_first"),
        (F.lag("valid_from").over(w).isNotNull() & ~F.lag("AddressID").over(w).eqNullSafe(F.col("AddressID")))
        .alias("_changed"))
    out = marked.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("versions"), F.count_distinct("AddressID").alias("distinct_addresses"),
        F.first("_first").alias("first_address_id"),
        F.max(F.when(F.col("valid_to").isNull(), F.col("AddressID"))).alias("current_address_id"),
        F.count_if("_changed").alias("changes"))
    return out.filter(F.col("distinct_addresses") >= 2)


# --- order documents -----------------------------------------------------------------------------

DOCUMENT_FIELDS = ("SalesOrderID", "SalesOrderNumber", "OrderDate", "CustomerID", "SubTotal", "TaxAmt", "Freight", "TotalDue")
ADDRESS_FIELDS = ("AddressLine", "City", "StateProvinceID", "PostalCode")
LINE_FIELDS = ("SalesOrderDetailID", "ProductID", "ProductName", "OrderQuantity", "UnitPrice", "UnitPriceDiscount", "TotalPrice")


def build_order_documents(headers: DataFrame, lines: DataFrame, addresses: DataFrame, products: DataFrame) -> DataFrame:
    """One nested row per order: its header, both addresses as they were on the order date, and all lines by their ids.

    ``headers``, ``lines`` and ``addresses`` are histories, ``products`` the raw extracts: a product has the name that its latest
    extract gives it, with or without a model. An address that did not exist yet is null, and an order without lines has an
    empty list. Lines of one order meet in one row, as an invoice needs them.
    """
    names = products.filter(F.col("ProductID").isNotNull()).groupBy(F.col("ProductID").alias("_p")).agg(
        F.max_by("Name", F.struct("extracted_at", "Name")).alias("ProductName"))
    named = current_versions(lines).join(names, F.col("ProductID") == F.col("_p"), "left")
    listed = named.groupBy(F.col("SalesOrderID").alias("_order")).agg(
        F.sort_array(F.collect_list(F.struct(*LINE_FIELDS))).alias("lines"))
    out = current_versions(headers).select(*DOCUMENT_FIELDS, "BillToAddressID", "ShipToAddressID")
    for name, address in (("bill_to", "BillToAddressID"), ("ship_to", "ShipToAddressID")):
        found = point_in_time_join(out, addresses, address, "AddressID", F.col("OrderDate").cast("timestamp_ntz"), ADDRESS_FIELDS)
        fields = F.struct(*(F.col(f"_h_{c}").alias(c) for c in ADDRESS_FIELDS))
        out = found.withColumn(name, F.when(F.col("_h_valid_from").isNotNull(), fields)).select(*out.columns, name)
    out = out.join(listed, F.col("SalesOrderID") == F.col("_order"), "left")
    none = F.array().cast(listed.schema["lines"].dataType)
    return out.select(*DOCUMENT_FIELDS, "bill_to", "ship_to", F.coalesce("lines", none).alias("lines"))


def erp_order_documents(spark: SparkSession, root: str) -> DataFrame:
    return build_order_documents(erp.erp_order_header_history(spark, root), erp.erp_order_line_history(spark, root),
                                 erp.erp_address_history(spark, root), read_source(spark, root, "product"))


def export_order_documents(documents: DataFrame, path: str) -> None:
    """Write one JSON object per order, nulls included, so that every document has all of its fields."""
    documents.write.option("ignoreNullFields", "false").json(path)
