"""Retail warehouse: customer and product histories, date and post dimensions, facts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (calendar_parts, content_hash_key, normalize_platform, rounded_mean_2dp,
                         sentiment_score, standardize_sentiment, trim_spaces)
from ..operators.history import fold_by_check
from ..operators.joins import point_in_time_join
from ..operators.keys import gap_free_key
from ..sources.raw import read_source

CUSTOMER_TRACKED = ("CustomerName", "Email", "Location")
CUSTOMER_COLUMNS = ("CustomerID", "CustomerName", "Email", "Location", "SignupDate")
PRODUCT_TRACKED = ("ProductName", "Category", "UnitPrice")
PRODUCT_COLUMNS = ("ProductID", "ProductName", "Category", "Stock", "UnitPrice")

# Audit time stamped on the sales fact when the caller gives none, so rebuilds repeat.
DEFAULT_RUN_TS = _dt.datetime(2025, 1, 1, 0, 0, 0)


# --- histories ---------------------------------------------------------------------------------

def build_customer_history(customers: DataFrame) -> DataFrame:
    """Check-rule history of retail customers keyed by CustomerID."""
    return fold_by_check(customers.select(*CUSTOMER_COLUMNS, "extracted_at"), "CustomerID",
                         CUSTOMER_TRACKED, CUSTOMER_COLUMNS)


def build_product_history(products: DataFrame) -> DataFrame:
    """Check-rule history of retail products keyed by ProductID; Stock is carried untracked."""
    return fold_by_check(products.select(*PRODUCT_COLUMNS, "extracted_at"), "ProductID",
                         PRODUCT_TRACKED, PRODUCT_COLUMNS)


def retail_customer_history(spark: SparkSession, root: str) -> DataFrame:
    return build_customer_history(read_source(spark, root, "customers_data"))


def retail_product_history(spark: SparkSession, root: str) -> DataFrame:
    return build_product_history(read_source(spark, root, "products_data"))


# --- dimensions --------------------------------------------------------------------------------

def build_dim_date(orders: DataFrame) -> DataFrame:
    """One row per distinct order date (null included), numbered in date order, null last."""
    dates = orders.select(F.col("OrderDate").alias("Order_date")).distinct()
    p = calendar_parts("Order_date")
    keyed = gap_free_key(dates, ["Order_date"], "date_id")
    return keyed.select(
        "date_id", "Order_date", p["year"].alias("order_year"), p["quarter"].alias("Quarter"),
        p["month"].alias("Order_month"), p["day"].alias("Order_day"), p["weekday"].alias("Day_abbr"),
        p["day_of_year"].alias("Day_of_the_year"), p["week"].alias("Week"))


def retail_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_date(read_source(spark, root, "orders_data"))


def clean_posts(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned social posts: normalized platform, trimmed content, standard label, content identity."""
    platform = normalize_platform("platform")
    return posts.select(
        content_hash_key("timestamp", platform, "content").alias("social_id"),
        F.col("timestamp").alias("event_ts"),
        platform.alias("platform_normalized"),
        trim_spaces("content").alias("content_clean"),
        standardize_sentiment("sentiment").alias("sentiment"),
        *keep)


def retail_dim_social_media(spark: SparkSession, root: str) -> DataFrame:
    return clean_posts(read_source(spark, root, "social_media"))


# --- social load and counts --------------------------------------------------------------------

ENRICHED_COLUMNS = ("social_id", "event_ts", "platform_normalized", "content_clean", "sentiment",
                    "sentiment_score")


def enrich_posts(posts: DataFrame) -> DataFrame:
    """Cleaned posts with their numeric sentiment score and arrival day."""
    cleaned = clean_posts(posts, keep=(F.to_date("loaded_at").alias("load_day"),))
    return cleaned.withColumn("sentiment_score", sentiment_score("sentiment"))


def build_social_enriched(posts: DataFrame) -> DataFrame:
    """The stored table an insert-only daily load leaves after loading every arrival day.

    Loading day by day stores a post identity with all of its rows of the first
    day it arrives, and nothing from later days; null identities only come in
    with the very first day, when the table is stored whole. That end state is
    computed here in one pass: the first arrival day per identity is a grouped
    minimum joined back on the identity (an identity has a handful of copies at
    most), and the first day overall is a one-row broadcast.
    """
    return build_social_enriched_from(enrich_posts(posts), first_load=True)


def build_social_enriched_from(enriched: DataFrame, first_load: bool) -> DataFrame:
    """Rows of enriched posts that a day-by-day insert-only load would store (see ``build_social_enriched``).

    With ``first_load`` false the target already holds rows, so null identities
    are never admitted.
    """
    first_day = enriched.agg(F.min("load_day").alias("_first_day"))
    firsts = (enriched.filter(F.col("social_id").isNotNull())
              .groupBy("social_id").agg(F.min("load_day").alias("_id_first_day")))
    with_first = (enriched.join(F.broadcast(first_day), F.col("load_day") == F.col("_first_day"), "left")
                  .join(firsts, "social_id", "left"))
    keep = F.when(F.col("social_id").isNull(), F.col("_first_day").isNotNull() & F.lit(first_load)).otherwise(
        F.col("load_day") == F.col("_id_first_day"))
    return with_first.filter(keep).select(*ENRICHED_COLUMNS)


def retail_social_enriched_load(spark: SparkSession, root: str) -> DataFrame:
    return build_social_enriched(read_source(spark, root, "social_media"))


def build_platform_sentiments(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy(F.col("platform_normalized").alias("Platform"), F.col("sentiment").alias("Sentiment"))
            .agg(F.count(F.lit(1)).alias("Sentiment_count")))


def retail_platform_sentiments(spark: SparkSession, root: str) -> DataFrame:
    return build_platform_sentiments(retail_social_enriched_load(spark, root))


def build_review_summary(reviews: DataFrame) -> DataFrame:
    """Per product: exact rounded mean rating, review rows, and the sorted distinct texts.

    The text list of one product is as long as its distinct texts; it is never
    truncated. Distinct texts are removed map-side before the list is built.
    """
    texts = F.expr("listagg(DISTINCT review_text, ' | ') WITHIN GROUP (ORDER BY review_text)")
    return reviews.groupBy(F.col("product_id").alias("Product_id")).agg(
        rounded_mean_2dp("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("Total_reviews"),
        texts.alias("Review_text"))


def retail_review_summary(spark: SparkSession, root: str) -> DataFrame:
    return build_review_summary(read_source(spark, root, "reviews"))


def build_web_traffic(weblogs: DataFrame) -> DataFrame:
    return (weblogs.groupBy(F.col("user_id").alias("Customer_id"), F.col("page").alias("Page"),
                            F.col("action").alias("Action_taken"))
            .agg(F.count(F.lit(1)).alias("Action_count")))


def retail_web_traffic(spark: SparkSession, root: str) -> DataFrame:
    return build_web_traffic(read_source(spark, root, "weblogs"))


# --- sales fact --------------------------------------------------------------------------------

ORDER_COLUMNS = ("OrderID", "OrderDate", "CustomerID", "ProductID", "Quantity", "TotalAmount", "PaymentMethod")


def number_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with review_id 1..N by time, customer, product, rating and text, nulls last."""
    return gap_free_key(reviews, ["timestamp", "customer_id", "product_id", "rating", "review_text"],
                        "review_id")


def customer_order_stats(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per customer (null customers together): distinct orders and mean non-null review rating.

    Both are aggregated before they meet the order lines, so the fact never
    multiplies an order by all of its customer's reviews.
    """
    counts = orders.groupBy("CustomerID").agg(F.count_distinct("OrderID").alias("Customer_order_count"))
    ratings = (reviews.filter(F.col("customer_id").isNotNull())
               .groupBy(F.col("customer_id").alias("CustomerID"))
               .agg(F.avg(F.col("rating").cast("double")).alias("_cust_avg")))
    return counts.join(ratings, "CustomerID", "left")


def build_fact_sales(orders: DataFrame, reviews: DataFrame, product_history: DataFrame,
                     dim_date: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Order lines with matched reviews, point-in-time price, customer stats and gap-free keys.

    Grain: one row per distinct order row per review of the same product and
    customer (Review_id 0 when none matches).
    """
    lines = orders.select(*ORDER_COLUMNS).distinct()
    numbered = number_reviews(reviews).select(
        F.col("product_id").alias("_r_product"), F.col("customer_id").alias("_r_customer"),
        "review_id", F.col("rating").alias("_r_rating"))
    matched = lines.join(numbered, (F.col("ProductID") == F.col("_r_product"))
                         & (F.col("CustomerID") == F.col("_r_customer")), "left")
    priced = point_in_time_join(matched, product_history, "ProductID", "ProductID",
                                F.col("OrderDate").cast("timestamp_ntz"), ["UnitPrice"])
    stats = customer_order_stats(orders, reviews).withColumnRenamed("CustomerID", "_s_customer")
    dates = dim_date.select(F.col("Order_date").alias("_d_date"), F.col("date_id").alias("_d_id"))
    joined = (priced.join(stats, F.col("CustomerID").eqNullSafe(F.col("_s_customer")), "left")
              .join(dates, F.col("OrderDate") == F.col("_d_date"), "left"))
    ts = F.lit(run_ts).cast("timestamp")
    fact = joined.select(
        F.col("OrderID").alias("Order_id"), F.col("CustomerID").alias("Customer_id"),
        F.coalesce(F.col("_d_id"), F.lit(0)).cast("bigint").alias("Date_id"),
        F.col("ProductID").alias("Product_id"),
        F.coalesce(F.col("review_id"), F.lit(0)).cast("bigint").alias("Review_id"),
        F.lit(0).cast("int").alias("Activity_id"),
        F.col("Quantity"), F.col("TotalAmount").alias("Total_amount"),
        F.col("_h_UnitPrice").cast("decimal(18,2)").alias("Product_price"),
        F.coalesce(F.col("_r_rating").cast("double"), F.lit(0.0)).alias("Avg_product_rating"),
        F.coalesce(F.col("_cust_avg"), F.lit(0.0)).alias("Avg_customer_rating"),
        F.col("Customer_order_count").cast("bigint"),
        F.col("PaymentMethod"),
        ts.alias("created_at"), ts.alias("updated_at"))
    keyed = gap_free_key(fact, ["Order_id", "Product_id", "Review_id", "Date_id", "Customer_id", "Quantity",
                                "Total_amount", "PaymentMethod", "Product_price"], "sales_id")
    return keyed.select("sales_id", *[c for c in fact.columns])


def retail_fact_sales(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    orders = read_source(spark, root, "orders_data")
    reviews = read_source(spark, root, "reviews")
    products = build_product_history(read_source(spark, root, "products_data"))
    return build_fact_sales(orders, reviews, products, build_dim_date(orders), run_ts)
