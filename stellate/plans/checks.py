"""The column rules declared on the eight retail models, and the whole test run as one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import SENTIMENT_LABELS
from ..operators.quality import Rule, between, evaluate, in_set, no_upper, not_null, unique
from ..sources.raw import read_source
from . import retail

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

RULES: dict[str, list[Rule]] = {
    "fact_sales": [*not_null("sales_id", "Order_id", "Customer_id", "Date_id", "Product_id"), unique("sales_id"),
                   between("Quantity", 0), between("Total_amount", 0), between("Product_price", 0)],
    "review_summary": [*not_null("Product_id"), unique("Product_id"), between("avg_rating", 0, 5),
                       between("Total_reviews", 0)],
    "web_traffic": [*not_null("Customer_id", "Page", "Action_taken"), between("Action_count", 0)],
    "platform_sentiments": [*not_null("Platform", "Sentiment"), between("Sentiment_count", 2),
                            in_set("Sentiment", SENTIMENT_LABELS)],
    "dim_date": [*not_null("date_id", "Order_date", "order_year", "Quarter", "Order_month", "Order_day", "Day_abbr",
                           "Day_of_the_year", "Week"),
                 unique("date_id"), unique("Order_date"), between("order_year", 2000), between("Order_month", 1, 12),
                 between("Order_day", 1, 31), between("Day_of_the_year", 1, 366), between("Week", 1, 53),
                 in_set("Quarter", (1, 2, 3, 4)), in_set("Day_abbr", WEEKDAYS)],
    "dim_social_media": [*not_null("event_ts", "platform_normalized", "content_clean", "sentiment"),
                         no_upper("platform_normalized"), in_set("sentiment", SENTIMENT_LABELS)],
    "customer_history": [*not_null("scd_id", "valid_from"), unique("scd_id")],
    "product_history": [*not_null("ProductID", "scd_id", "valid_from"), unique("scd_id"), between("Stock", 0),
                        between("UnitPrice", 0)],
}


def check_table(df: DataFrame, model: str) -> DataFrame:
    return evaluate(df, RULES[model]).orderBy("_pos").select("rule", "failures")


def build_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight checked models, each built once from the raw sources."""
    orders = read_source(spark, root, "orders_data")
    reviews = read_source(spark, root, "reviews")
    posts = read_source(spark, root, "social_media")
    products = retail.build_product_history(read_source(spark, root, "products_data"))
    dim_date = retail.build_dim_date(orders)
    return {
        "fact_sales": retail.build_fact_sales(orders, reviews, products, dim_date),
        "review_summary": retail.build_review_summary(reviews),
        "web_traffic": retail.build_web_traffic(read_source(spark, root, "weblogs")),
        "platform_sentiments": retail.build_platform_sentiments(retail.build_social_enriched(posts)),
        "dim_date": dim_date,
        "dim_social_media": retail.clean_posts(posts),
        "customer_history": retail.build_customer_history(read_source(spark, root, "customers_data")),
        "product_history": products,
    }


def build_quality_report(models: dict[str, DataFrame]) -> DataFrame:
    parts = [evaluate(df, RULES[m]).select(F.lit(m).alias("model"), "rule", "failures") for m, df in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def checks_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return check_table(retail.retail_fact_sales(spark, root), "fact_sales")


def checks_review_summary(spark: SparkSession, root: str) -> DataFrame:
    return check_table(retail.retail_review_summary(spark, root), "review_summary")


def checks_web_traffic(spark: SparkSession, root: str) -> DataFrame:
    return check_table(retail.retail_web_traffic(spark, root), "web_traffic")


def checks_platform_sentiments(spark: SparkSession, root: str) -> DataFrame:
    return check_table(retail.retail_platform_sentiments(spark, root), "platform_sentiments")


def checks_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return check_table(retail.retail_dim_date(spark, root), "dim_date")


def checks_dim_social_media(spark: SparkSession, root: str) -> DataFrame:
    return check_table(retail.retail_dim_social_media(spark, root), "dim_social_media")


def checks_customer_history(spark: SparkSession, root: str) -> DataFrame:
    return check_table(retail.retail_customer_history(spark, root), "customer_history")


def checks_product_history(spark: SparkSession, root: str) -> DataFrame:
    return check_table(retail.retail_product_history(spark, root), "product_history")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return build_quality_report(build_models(spark, root))
