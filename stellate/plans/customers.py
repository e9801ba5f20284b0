"""Retail customers as people: one record for all IDs of a customer, and how likely they are to order again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import strip_whitespace
from ..sources.raw import read_source
from .retail import ORDER_COLUMNS, retail_customer_history
from .web import customer_identity_clusters

CONTACT = ("CustomerName", "Email", "Location")


# --- golden record -------------------------------------------------------------------------------

def build_golden_record(clusters: DataFrame, history: DataFrame, orders: DataFrame, reviews: DataFrame, weblogs: DataFrame) -> DataFrame:
    """One record per cluster of customer IDs: its newest contact data, and totals over all its IDs.

    Each contact column is chosen on its own: the newest value that is neither null nor blank among all versions of the cluster's
    IDs, and of equally new ones that of the smallest ID. Rows of facts are counted by customer before they meet the clusters,
    identical rows once, so a guest account with a large share of all rows is one row by then. Rows whose customer is unknown
    are left out.
    """
    ids = clusters.select("CustomerID", "cluster_id")

    def newest(column: str) -> Column:
        usable = strip_whitespace(column) != ""
        return F.max_by(F.when(usable, F.col(column)), F.when(usable, F.struct("valid_from", -F.col("CustomerID")))).alias(column)

    def counted(rows: DataFrame, customer: str, name: str) -> DataFrame:
        n = rows.filter(F.col(customer).isNotNull()).distinct().groupBy(F.col(customer).alias("CustomerID")).agg(F.count(F.lit(1)).alias(name))
        return ids.join(n, "CustomerID").groupBy("cluster_id").agg(F.sum(name).alias(name))

    contact = ids.join(history, "CustomerID").groupBy("cluster_id").agg(*map(newest, CONTACT))
    by_order = (orders.select(*ORDER_COLUMNS).filter(F.col("CustomerID").isNotNull()).distinct().groupBy("CustomerID", "OrderID")
                .agg(F.sum("TotalAmount").cast("decimal(28,2)").alias("revenue"), F.max("OrderDate").alias("last_order_date")))
    # an order shared by several IDs of a cluster is one order
    bought = (by_order.join(ids, "CustomerID").groupBy("cluster_id", "OrderID")
              .agg(F.sum("revenue").alias("revenue"), F.max("last_order_date").alias("last_order_date"))
              .groupBy("cluster_id").agg(F.count("OrderID").alias("orders"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                                         F.max("last_order_date").alias("last_order_date")))
    out = ids.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("customer_ids")).join(contact, "cluster_id", "left")
    for part in (bought, counted(reviews, "customer_id", "reviews"), counted(weblogs, "user_id", "web_events")):
        out = out.join(part, "cluster_id", "left")
    return out.fillna(0, ["orders", "reviews", "web_events"]).select(
        "cluster_id", "customer_ids", *CONTACT, "orders", "revenue", "last_order_date", "reviews", "web_events")


def customer_golden_record(spark: SparkSession, root: str) -> DataFrame:
    clusters = customer_identity_clusters(spark, root).checkpoint()
    return build_golden_record(clusters, retail_customer_history(spark, root),
                               *(read_source(spark, root, t) for t in ("orders_data", "reviews", "weblogs")))


# --- repurchase ----------------------------------------------------------------------------------

HABITS = ("recency", "tenure", "days", "recent_days", "year_days", "pace")


def customer_habits(orders: DataFrame, cutoffs: list[dt.date], horizon: int) -> DataFrame:
    """How each customer had ordered before each cut-off date, and whether they did in the ``horizon`` days from it.

    Order days, not order lines, are counted. One pass over the orders serves all cut-offs; customers without an earlier
    order have no row for a cut-off.
    """
    days = orders.filter("CustomerID is not null and OrderDate is not null").select("CustomerID", "OrderDate").distinct()
    each = days.withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs))))
    ago = F.date_diff("cutoff", "OrderDate")
    seen = each.withColumn("ago", ago).filter(F.col("ago") > -horizon).groupBy("CustomerID", "cutoff").agg(
        F.min(F.when(F.col("ago") > 0, F.col("ago"))).alias("last"), F.max(F.when(F.col("ago") > 0, F.col("ago"))).alias("first"),
        *(F.count_if(F.col("ago").between(1, n)).alias(c) for c, n in (("all", 1 << 30), ("recent", horizon), ("year", 365))),
        F.max((F.col("ago") <= 0).cast("double")).alias("label"))
    return seen.filter("last is not null").select(
        "CustomerID", "cutoff", "label", F.log1p("last").alias("recency"), F.log1p("first").alias("tenure"), F.log1p("all").alias("days"),
        F.log1p("recent").alias("recent_days"), F.log1p("year").alias("year_days"),
        (F.log1p("all") - F.log1p("first")).alias("pace"))


def build_repurchase_predictor(orders: DataFrame, as_of: dt.date, horizon: int = 90, periods: int = 4) -> DataFrame:
    """The chance that each customer with an order before ``as_of`` orders again in the ``horizon`` days from that date.

    A logistic regression learns from the same question asked at ``periods`` earlier dates, whose answers are known by ``as_of``.
    It has no penalty, so its mean prediction equals the share of customers who did order. Later rows are not read. If all
    earlier answers agree, or there are none, every customer gets their smoothed share.
    """
    known = orders.filter(F.col("OrderDate") < F.lit(as_of))
    earlier = [as_of - dt.timedelta(days=horizon * k) for k in range(1, periods + 1)]
    habits = customer_habits(known, [as_of, *earlier], horizon)
    train, now = (habits.filter(F.col("cutoff") != F.lit(as_of)).checkpoint(), habits.filter(F.col("cutoff") == F.lit(as_of)))
    n, again = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if again in (0, n):
        return now.select("CustomerID", F.lit((again + 1) / (n + 2)).alias("probability"))
    model = Pipeline(stages=[VectorAssembler(inputCols=list(HABITS), outputCol="_habits"),
                             StandardScaler(inputCol="_habits", outputCol="features", withMean=True),
                             LogisticRegression(maxIter=100, regParam=0.0)]).fit(train)
    return model.transform(now).select("CustomerID", vector_to_array("probability")[1].alias("probability"))


def customer_repurchase_predictor(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    return build_repurchase_predictor(read_source(spark, root, "orders_data"), as_of)
