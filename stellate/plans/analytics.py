"""Retail analytics marts over orders, reviews and the product and customer histories."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import month_start, strip_whitespace
from ..operators.history import as_of as versions_as_of
from ..operators.history import current_versions
from ..operators.joins import point_in_time_join
from ..sources.raw import read_source
from .retail import build_customer_history, build_product_history

ORDER_COLUMNS = ("OrderID", "OrderDate", "CustomerID", "ProductID", "Quantity", "TotalAmount", "PaymentMethod")


def _orders(spark, root) -> DataFrame:
    return read_source(spark, root, "orders_data")


def _distinct_orders(spark, root) -> DataFrame:
    return _orders(spark, root).select(*ORDER_COLUMNS).distinct()


def _midnight(c: str):
    return F.col(c).cast("timestamp_ntz")


# --- point in time -------------------------------------------------------------------------------

def order_price_at_date(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with the product's unit price in the version valid on the order date."""
    history = build_product_history(read_source(spark, root, "products_data"))
    joined = point_in_time_join(_orders(spark, root), history, "ProductID", "ProductID", _midnight("OrderDate"),
                                ["UnitPrice"])
    return joined.select("OrderID", "ProductID", "OrderDate", F.col("_h_UnitPrice").alias("UnitPrice"),
                         F.col("_h_valid_from").alias("version_from"))


def customer_location_at_order(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with the customer's location and email as recorded on the order date."""
    history = build_customer_history(read_source(spark, root, "customers_data"))
    joined = point_in_time_join(_orders(spark, root), history, "CustomerID", "CustomerID", _midnight("OrderDate"),
                                ["Location", "Email"])
    return joined.select("OrderID", "CustomerID", "OrderDate", F.col("_h_Location").alias("Location"),
                         F.col("_h_Email").alias("Email"), F.col("_h_valid_from").isNotNull().alias("in_history"))


CUSTOMER_STATE = ("CustomerID", "CustomerName", "Email", "Location", "SignupDate", "valid_from")


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    history = build_customer_history(read_source(spark, root, "customers_data"))
    return current_versions(history).select(*CUSTOMER_STATE)


DEFAULT_AS_OF = _dt.datetime(2022, 1, 1)


def customers_as_of(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer state as recorded at ``as_of`` (time travel over the history)."""
    history = build_customer_history(read_source(spark, root, "customers_data"))
    return versions_as_of(history, as_of).select(*CUSTOMER_STATE)


def daily_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order date and the product category valid on that date."""
    history = build_product_history(read_source(spark, root, "products_data"))
    joined = point_in_time_join(_distinct_orders(spark, root), history, "ProductID", "ProductID",
                                _midnight("OrderDate"), ["Category"])
    return joined.groupBy("OrderDate", F.col("_h_Category").alias("Category")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("Quantity").cast("bigint")).alias("units"),
        F.sum("TotalAmount").alias("revenue"))


# --- sales summaries -----------------------------------------------------------------------------

def monthly_sales_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    rows = _distinct_orders(spark, root).filter(F.col("OrderDate").isNotNull())
    return rows.groupBy(month_start("OrderDate").alias("month"),
                        F.lower(strip_whitespace("PaymentMethod")).alias("payment_method")).agg(
        F.count_distinct("OrderID").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("TotalAmount").alias("revenue"))


DEFAULT_RFM_DATE = _dt.date(2025, 1, 1)


def customer_rfm(spark: SparkSession, root: str, as_of=DEFAULT_RFM_DATE) -> DataFrame:
    """Recency, frequency and monetary value per customer at ``as_of``."""
    day = F.lit(as_of).cast("date")
    rows = _distinct_orders(spark, root).filter(F.col("CustomerID").isNotNull() & (F.col("OrderDate") < day))
    agg = rows.groupBy("CustomerID").agg(
        F.min("OrderDate").alias("first_order_date"), F.max("OrderDate").alias("last_order_date"),
        F.count_distinct("OrderID").alias("frequency"), F.sum("TotalAmount").alias("monetary"))
    return agg.select("CustomerID", "first_order_date", "last_order_date",
                      F.datediff(day, F.col("last_order_date")).alias("recency_days"), "frequency", "monetary")


def first_order_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-order-month cohort that orders again N months later.

    Rows are reduced to distinct (customer, month) pairs first, so a customer
    with thousands of orders is one row per active month.
    """
    active = (_orders(spark, root).filter(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull())
              .select("CustomerID", month_start("OrderDate").alias("month")).distinct())
    cohorts = active.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "CustomerID").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"), "CustomerID")
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def top_products_by_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue products of each current category.

    The ``row_number() <= k`` filter lets Spark keep only each partition's top
    ``k`` per category before the shuffle, so a huge category moves ``k`` rows
    per partition rather than all of its products.
    """
    revenue = (_distinct_orders(spark, root).filter(F.col("ProductID").isNotNull())
               .groupBy("ProductID").agg(F.sum("TotalAmount").alias("revenue"))
               .filter(F.col("revenue").isNotNull()))
    category = current_versions(build_product_history(read_source(spark, root, "products_data"))).select(
        "ProductID", "Category")
    ranked = revenue.join(category, "ProductID", "left").withColumn(
        "rank", F.row_number().over(Window.partitionBy("Category").orderBy(F.desc("revenue"), F.asc("ProductID"))))
    return ranked.filter(F.col("rank") <= k).select("Category", F.col("rank").cast("int"), "ProductID", "revenue")


def product_rating_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    reviews = (read_source(spark, root, "reviews").filter(F.col("product_id").isNotNull())
               .groupBy(F.col("product_id").alias("ProductID"))
               .agg(F.count(F.lit(1)).alias("review_count"), F.avg(F.col("rating").cast("double")).alias("avg_rating")))
    sales = (_distinct_orders(spark, root).filter(F.col("ProductID").isNotNull()).groupBy("ProductID")
             .agg(F.count_distinct("OrderID").alias("orders"), F.sum(F.col("Quantity").cast("bigint")).alias("units"),
                  F.sum("TotalAmount").alias("revenue")))
    joined = reviews.join(sales, "ProductID", "full_outer")
    return joined.select("ProductID", F.coalesce("review_count", F.lit(0)).alias("review_count"), "avg_rating",
                         F.coalesce("orders", F.lit(0)).alias("orders"), "units", "revenue")


def product_pair_affinity(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Products bought together: support, confidence and lift of each pair in at least ``min_orders`` baskets.

    A basket is an order's set of distinct products. Only products that are in
    at least ``min_orders`` baskets can form such a pair, so baskets are pruned
    to those products before pairs are formed; pairs are built by joining the
    pruned baskets with themselves on the order key.
    """
    baskets = (_orders(spark, root).filter(F.col("OrderID").isNotNull() & F.col("ProductID").isNotNull())
               .select("OrderID", "ProductID").distinct())
    n_baskets = baskets.agg(F.count_distinct("OrderID").alias("baskets"))
    support = baskets.groupBy("ProductID").agg(F.count(F.lit(1)).alias("n"))
    frequent = baskets.join(support.filter(F.col("n") >= min_orders).select("ProductID"), "ProductID", "left_semi")
    a = frequent.select("OrderID", F.col("ProductID").alias("product_a"))
    b = frequent.select(F.col("OrderID").alias("_b_order"), F.col("ProductID").alias("product_b"))
    pairs = (a.join(b, (F.col("OrderID") == F.col("_b_order")) & (F.col("product_a") < F.col("product_b")))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .filter(F.col("orders_together") >= min_orders))
    sa = support.select(F.col("ProductID").alias("product_a"), F.col("n").alias("orders_a"))
    sb = support.select(F.col("ProductID").alias("product_b"), F.col("n").alias("orders_b"))
    joined = (pairs.join(sa, "product_a").join(sb, "product_b")
              .withColumn("_k", F.lit(0)).join(F.broadcast(n_baskets.withColumn("_k", F.lit(0))), "_k"))
    return joined.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") / F.col("orders_a")).alias("confidence_a_b"),
        (F.col("orders_together") * F.col("baskets") / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


def customer_purchase_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Typical and longest gap between purchase days per repeat customer.

    The gap window runs over distinct (customer, day) pairs, so a customer's
    window holds at most one row per calendar day, however many orders.
    """
    rows = _orders(spark, root).filter(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull())
    days = rows.select("CustomerID", "OrderDate").distinct()
    gaps = days.withColumn("_gap", F.datediff("OrderDate", F.lag("OrderDate").over(
        Window.partitionBy("CustomerID").orderBy("OrderDate"))))
    per_day = gaps.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("order_days"), F.min("OrderDate").alias("first_order_date"),
        F.max("OrderDate").alias("last_order_date"), F.max("_gap").alias("max_gap_days"))
    orders = rows.groupBy("CustomerID").agg(F.count_distinct("OrderID").alias("orders"))
    out = per_day.filter(F.col("order_days") >= 2).join(orders, "CustomerID")
    return out.select(
        "CustomerID", "orders", "order_days", "first_order_date", "last_order_date",
        (F.datediff("last_order_date", "first_order_date") / (F.col("order_days") - 1)).alias("mean_days_between"),
        F.col("max_gap_days").cast("int"))


def verified_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews marked verified when the author bought the product on or before the review day."""
    firsts = (_orders(spark, root).filter(F.col("CustomerID").isNotNull() & F.col("ProductID").isNotNull())
              .groupBy(F.col("CustomerID").alias("_c"), F.col("ProductID").alias("_p"))
              .agg(F.min("OrderDate").alias("first_purchase_date")))
    reviews = read_source(spark, root, "reviews")
    joined = reviews.join(firsts, (F.col("customer_id") == F.col("_c")) & (F.col("product_id") == F.col("_p")), "left")
    verified = F.coalesce(F.col("first_purchase_date") <= F.to_date("timestamp"), F.lit(False))
    return joined.select("product_id", "customer_id", "timestamp", "rating", "first_purchase_date",
                         verified.alias("verified"))


def build_stock_position(products: DataFrame, orders: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Stock expected per product on the morning of ``as_of``, and the days it lasts at the rate sold since its report.

    The latest reported stock comes from the extracts, as the product history does not follow stock. Order lines are
    summed per product and day before they meet the reports, so a product with very many lines is no hot key.
    """
    day = F.lit(as_of).cast("date")
    reported = (products.filter(F.col("ProductID").isNotNull() & F.col("Stock").isNotNull()
                                & (F.col("extracted_at") < day.cast("timestamp_ntz")))
                .groupBy("ProductID").agg(F.max(F.struct("extracted_at", "Stock")).alias("last"))
                .select("ProductID", F.col("last.extracted_at").alias("reported_at"), F.col("last.Stock").alias("reported_stock")))
    daily = (orders.filter(F.col("OrderDate") < day).distinct().groupBy("ProductID", "OrderDate")
             .agg(F.sum("Quantity").alias("units")))
    since = F.col("reported_at").cast("date")
    expected, sold = F.col("reported_stock") - F.col("units_sold"), F.col("units_sold")
    sums = (reported.join(daily, "ProductID", "left").groupBy("ProductID", "reported_at", "reported_stock")
            .agg(F.coalesce(F.sum(F.when(F.col("OrderDate") >= since, F.col("units"))), F.lit(0)).alias("units_sold")))
    return sums.select("ProductID", "reported_at", "reported_stock", "units_sold", expected.alias("expected_stock"),
                       F.when(sold > 0, F.when(expected < 0, 0.0).otherwise(expected / (sold / F.datediff(day, since))))
                       .alias("days_left"))


def product_stock_position(spark: SparkSession, root: str) -> DataFrame:
    return build_stock_position(read_source(spark, root, "products_data"), read_source(spark, root, "orders_data"))
