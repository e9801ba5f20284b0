"""Click-stream and post-arrival reports: sessions, funnels, transitions, PageRank, lateness,
daily activity and approximate (sketch-based) summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import month_start, normalize_email, strip_whitespace
from ..operators.graph import connected_components, pagerank
from ..operators.running import totals_as_of
from ..operators.sessions import sessionize
from ..sources.raw import read_source

SESSION_GAP_MINUTES = 30
TRANSITION_ORDER = ("event_ts", "ingested_at", "page", "action")


def _signed_in(spark, root) -> DataFrame:
    return read_source(spark, root, "weblogs").filter(F.col("user_id").isNotNull()).distinct()


def normalized_action(col: str = "action"):
    return F.lower(strip_whitespace(col))


def build_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session of each user's (already de-duplicated, signed-in) events."""
    s = sessionize(events, "user_id", "event_ts", gap_minutes)
    return s.groupBy("user_id", "session_start").agg(
        F.max("event_ts").alias("session_end"), F.count(F.lit(1)).alias("events"),
        F.count_distinct("page").alias("distinct_pages"),
        F.count_if(normalized_action() == "purchase").alias("purchases"))


def web_sessions(spark: SparkSession, root: str) -> DataFrame:
    return build_sessions(_signed_in(spark, root))


def build_page_transitions(events: DataFrame) -> DataFrame:
    s = sessionize(events, "user_id", "event_ts", SESSION_GAP_MINUTES, order=TRANSITION_ORDER, carry="page")
    return (s.filter("has_prev").groupBy(F.col("prev_page").alias("from_page"), F.col("page").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return build_page_transitions(_signed_in(spark, root))


def page_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank over the page-transition graph (null pages and self-moves left out)."""
    t = page_transitions(spark, root).filter(
        F.col("from_page").isNotNull() & F.col("to_page").isNotNull() & (F.col("from_page") != F.col("to_page")))
    edges = t.select(F.col("from_page").alias("src"), F.col("to_page").alias("dst"),
                     F.col("transitions").cast("double").alias("weight"))
    return pagerank(edges).select(F.col("node").alias("page"), "rank")


def web_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily view -> cart -> purchase funnel.

    A user converts on a day when some cart event lies between their first view
    and their last purchase of that day; that holds exactly when a view, a cart
    and a purchase occur in that order. Per (day, user) only first view and last
    purchase are kept, so the check is two grouped passes and one join.
    """
    ev = (read_source(spark, root, "weblogs").filter(F.col("user_id").isNotNull())
          .select("user_id", F.to_date("event_ts").alias("day"), "event_ts", normalized_action().alias("act")))
    per_user = ev.groupBy("day", "user_id").agg(
        F.min(F.when(F.col("act") == "view", F.col("event_ts"))).alias("_first_view"),
        F.max(F.when(F.col("act") == "purchase", F.col("event_ts"))).alias("_last_purchase"),
        F.count_if(F.col("act") == "add_to_cart").alias("_carts"))
    carts = ev.filter(F.col("act") == "add_to_cart").select(
        F.col("day").alias("_d"), F.col("user_id").alias("_u"), F.col("event_ts").alias("_cart_ts"))
    converted = (carts.join(per_user.filter(F.col("_first_view").isNotNull() & F.col("_last_purchase").isNotNull()),
                            (F.col("_d") == F.col("day")) & (F.col("_u") == F.col("user_id"))
                            & (F.col("_cart_ts") >= F.col("_first_view")) & (F.col("_cart_ts") <= F.col("_last_purchase")),
                            "left_semi")
                 .select(F.col("_d").alias("day"), F.col("_u").alias("user_id")).distinct()
                 .withColumn("_converted", F.lit(True)))
    flags = per_user.join(converted, ["day", "user_id"], "left")
    return flags.groupBy("day").agg(
        F.count_if(F.col("_first_view").isNotNull()).alias("users_viewed"),
        F.count_if(F.col("_carts") > 0).alias("users_carted"),
        F.count_if(F.col("_last_purchase").isNotNull()).alias("users_purchased"),
        F.count_if(F.coalesce("_converted", F.lit(False))).alias("users_converted"))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    ev = read_source(spark, root, "weblogs")
    out = ev.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_events"))
    return out.withColumn("events_per_user", F.when(
        F.col("active_users") > 0, (F.col("events") - F.col("anonymous_events")) / F.col("active_users")))


# Lateness buckets: name and lower bound in seconds, in ascending order.
LATENESS_BUCKETS = (("under_1m", 0), ("1m_1h", 60), ("1h_1d", 3600), ("1d_7d", 86400), ("over_7d", 604800))


def lateness_bucket(arrived: str, happened: str):
    lag_s = F.unix_micros(F.col(arrived).cast("timestamp")) - F.unix_micros(F.col(happened).cast("timestamp"))
    out = F.when(F.col(arrived).isNull() | F.col(happened).isNull(), F.lit("unknown")).when(
        lag_s < 0, F.lit("negative"))
    for name, low in reversed(LATENESS_BUCKETS):
        out = out.when(lag_s >= low * 1_000_000, F.lit(name))
    return out


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    web = read_source(spark, root, "weblogs").select(
        F.lit("weblogs").alias("source"), lateness_bucket("ingested_at", "event_ts").alias("bucket"))
    posts = read_source(spark, root, "social_media").select(
        F.lit("social_media").alias("source"), lateness_bucket("loaded_at", "timestamp").alias("bucket"))
    counts = web.unionByName(posts).groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    # the window runs over the aggregated (source, bucket) rows: at most seven per source
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("source")))


# --- approximate summaries -----------------------------------------------------------------------

#: Sketches of 13 KB that a task holds at a time, about.
SKETCHES_PER_TASK = 2000


def dealt_by_page(events: DataFrame) -> DataFrame:
    """``events (page, user_id)`` in as many parts as it takes for each to hold about ``SKETCHES_PER_TASK`` pages."""
    pages = events.agg(F.approx_count_distinct("page")).first()[0]
    parts = max(pages // SKETCHES_PER_TASK + 1, int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return events.repartition(parts, "page")


def approx_distinct_visitors_per_page(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct signed-in visitors per page.

    The sketches merge associatively, so the estimate does not depend on how
    rows are partitioned. A sketch takes its full size however few visitors a
    page has, so events are dealt by page before they are counted: a task then
    holds sketches of its own share of the pages, not of all of them.
    """
    events = read_source(spark, root, "weblogs").filter(F.col("page").isNotNull()).select("page", "user_id")
    return dealt_by_page(events).groupBy("page").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))


def approx_order_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per month: exact line count and approximate 50th/90th/99th percentiles of amounts.

    ``percentile_approx`` keeps a bounded quantile summary per month and returns
    actual amounts whose rank error is at most ``1/accuracy`` of the count.
    """
    rows = read_source(spark, root, "orders_data").filter(
        F.col("OrderDate").isNotNull() & F.col("TotalAmount").isNotNull())
    q = F.percentile_approx(F.col("TotalAmount"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy(month_start("OrderDate").alias("month")).agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select("month", "lines", *[F.col("_q")[i].cast("double").alias(n)
                                          for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_pages(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Pages holding at least ``share`` of all non-null-page events, with their counts.

    The per-page counts are combined map-side, so only one partial count per
    page and partition crosses the network; the counts returned are exact,
    which is within any error allowance.
    """
    ev = read_source(spark, root, "weblogs").filter(F.col("page").isNotNull())
    counts = ev.groupBy("page").agg(F.count(F.lit(1)).alias("_n"))
    total = ev.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(0))
    joined = counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    return joined.filter(F.col("_n") >= F.col("_total") * share).select(
        "page", F.col("_n").cast("double").alias("approx_events"))


# --- identity ------------------------------------------------------------------------------------

def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer IDs linked, directly or through others, by a shared normalized email address."""
    customers = read_source(spark, root, "customers_data").filter(F.col("CustomerID").isNotNull())
    nodes = customers.select(F.col("CustomerID").alias("node")).distinct()
    links = customers.select(F.col("CustomerID").alias("node"), normalize_email("Email").alias("group")).filter(
        F.col("group").isNotNull())
    labels = connected_components(nodes, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("CustomerID"), F.col("label").alias("cluster_id"),
                                              "cluster_size")


def build_sales_web_activity(orders: DataFrame, weblogs: DataFrame) -> DataFrame:
    """Every order line with its customer's visits to the page of its product, up to the order day.

    Clicks are first counted by customer, product and day. These counts are added up along the days and
    read at the order days, so no line ever meets its single clicks, and a shared login or a product
    that everybody buys has no more rows than days. Identical clicks count once.
    """
    page = F.regexp_replace(F.lower(F.regexp_extract("page", r"(?s)^[^?]*", 0)), r"/\z", "")
    product = F.regexp_extract(page, r"^/product/(-?[0-9]+)\z", 1).try_cast("bigint")
    visits = (weblogs.withColumns({"ProductID": product, "day": F.to_date("event_ts")})
              .filter((F.concat(F.lit("/product/"), F.col("ProductID").cast("string")) == page) & F.col("user_id").isNotNull())
              .repartition("user_id", "ProductID", "day").distinct())
    by_time = (visits.groupBy("user_id", "ProductID", "day", "event_ts")
               .agg(F.count(F.lit(1)).alias("activities"), F.min(normalized_action()).alias("action")))
    by_day = (by_time.groupBy(F.col("user_id").alias("CustomerID"), "ProductID", F.col("day").alias("OrderDate"))
              .agg(F.sum("activities").alias("activities"), F.max(F.struct("event_ts", "action")).alias("last")))
    key = ["CustomerID", "ProductID", "OrderDate"]
    seen = totals_as_of(by_day, orders, key[:2], "OrderDate", ["activities"], ["last"])
    return orders.select("OrderID", *key).join(seen, key, "left").select(
        "OrderID", "OrderDate", "CustomerID", "ProductID", F.coalesce("activities", F.lit(0)).alias("activities"),
        F.col("last.event_ts").alias("last_activity_ts"), F.col("last.action").alias("last_action"))


def sales_web_activity(spark: SparkSession, root: str) -> DataFrame:
    return build_sales_web_activity(read_source(spark, root, "orders_data"), read_source(spark, root, "weblogs"))
